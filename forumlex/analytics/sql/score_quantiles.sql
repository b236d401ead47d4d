SELECT year, subreddit, n AS comments, scores[1] AS min_score,
    scores[(50 * n + 99) // 100] AS p50, scores[(90 * n + 99) // 100] AS p90,
    scores[(99 * n + 99) // 100] AS p99, scores[n] AS max_score
FROM (
    SELECT year, subreddit, count(*) AS n, list(score ORDER BY score) AS scores
    FROM ({{kept_comments}}) WHERE isfinite(score) GROUP BY ALL
)
