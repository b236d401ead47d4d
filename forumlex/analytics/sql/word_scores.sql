WITH scored AS (
    SELECT score, tokens, avg(score) OVER (PARTITION BY year, subreddit) AS group_mean
    FROM ({{kept_comments}}) WHERE isfinite(score)
)
SELECT word, count(*) AS word_comments, avg(score) AS avg_score, avg(group_mean) AS expected_score,
    count(*) FILTER (score < 0) / count(*) AS negative_share
FROM (SELECT score, group_mean, unnest(list_distinct(tokens)) AS word FROM scored)
GROUP BY word
HAVING word_comments >= 5
