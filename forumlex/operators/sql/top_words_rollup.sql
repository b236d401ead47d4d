WITH scoped AS (
    SELECT level, if(level = 'year', year, NULL) AS year,
        if(level = 'subreddit', subreddit, NULL) AS subreddit, score, tokens
    FROM (SELECT *, unnest(['year', 'subreddit', 'all']) AS level FROM ({{kept_comments}}))
),
totals AS (
    SELECT level, year, subreddit, count(*) AS comments,
        avg(score) FILTER (isfinite(score)) AS avg_score, sum(len(tokens))::BIGINT AS total_tokens
    FROM scoped GROUP BY ALL
),
counts AS (
    SELECT level, year, subreddit, word, count(*) AS occurrences
    FROM (SELECT level, year, subreddit, unnest(tokens) AS word FROM scoped) GROUP BY ALL
)
SELECT t.level, t.year, t.subreddit, comments, avg_score, word, occurrences, total_tokens,
    occurrences / total_tokens AS relative_frequency,
    row_number() OVER (
        PARTITION BY t.level, t.year, t.subreddit ORDER BY occurrences DESC, word
    )::INT AS rank
FROM counts c JOIN totals t
    ON c.year IS NOT DISTINCT FROM t.year AND c.subreddit IS NOT DISTINCT FROM t.subreddit
QUALIFY rank <= 10
