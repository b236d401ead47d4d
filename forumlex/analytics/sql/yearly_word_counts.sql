SELECT *, sum(occurrences) OVER (PARTITION BY year)::BIGINT AS total_tokens
FROM (
    SELECT year, word, count(*) AS occurrences, count(DISTINCT subreddit) AS subreddits
    FROM (SELECT year, subreddit, unnest(tokens) AS word FROM ({{kept_comments}}))
    GROUP BY ALL
)
