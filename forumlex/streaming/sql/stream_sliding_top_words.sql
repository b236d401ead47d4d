WITH windows AS (
    SELECT date_trunc('week', created_at)::DATE - unnest([0, 7, 14, 21]) AS window_start, tokens
    FROM ({{kept_comments}}) WHERE created_at IS NOT NULL
),
counts AS (
    SELECT window_start, word, count(*) AS occurrences
    FROM (SELECT window_start, unnest(tokens) AS word FROM windows) GROUP BY ALL
)
SELECT *, sum(occurrences) OVER (PARTITION BY window_start)::BIGINT AS total_tokens,
    row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word)::INT AS rank
FROM counts
QUALIFY rank <= 10
