SELECT date_trunc('week', created_at)::DATE AS week_start, subreddit,
    count(*) FILTER (NOT late) AS comments, sum(if(late, 0, len(tokens)))::BIGINT AS total_tokens,
    avg(score) FILTER (NOT late) AS avg_score, count(*) FILTER (late) AS late_comments
FROM (
    SELECT DISTINCT ON (comment_id, fetched_at) *, fetched_at > created_at + INTERVAL 168 HOUR AS late
    FROM ({{kept_comments}}) WHERE created_at IS NOT NULL
)
GROUP BY ALL
