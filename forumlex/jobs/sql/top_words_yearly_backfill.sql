SELECT year, count(*) AS subreddits, sum(words)::BIGINT AS ranking_rows,
    sum(comments)::BIGINT AS comments, sum(total_tokens)::BIGINT AS total_tokens,
    sum(ranked)::BIGINT AS ranked_occurrences
FROM (
    SELECT year, subreddit, comments, total_tokens, count(*) AS words, sum(occurrences) AS ranked
    FROM ({{top_words}}) GROUP BY ALL
)
GROUP BY year
