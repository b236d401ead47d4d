WITH runs AS ({{both_saved_runs}}),
cells AS (
    FROM runs UNPIVOT INCLUDE NULLS (
        spelling FOR name IN (avg_score, comments, occurrences, rank, relative_frequency, total_tokens)
    )
),
spellings AS (SELECT spelling FROM cells),
compared AS (
    SELECT year, subreddit, word, name,
        count(*) FILTER (side = 'a') AS rows_in_a, count(*) FILTER (side = 'b') AS rows_in_b,
        count(DISTINCT coalesce(spelling, '')) = 1 OR (
            name IN ('avg_score', 'relative_frequency')
            AND count(*) FILTER (isfinite(number)) = 2
            AND max(number) - min(number) <= 1e-9 * max(abs(number))
        ) AS agrees
    FROM cells LEFT JOIN ({{parsed_numbers}}) USING (spelling)
    GROUP BY year, subreddit, word, name
),
words AS (
    SELECT year, subreddit, word, rows_in_a, rows_in_b,
        string_agg(name, ',' ORDER BY name) FILTER (NOT agrees) AS changes
    FROM compared GROUP BY ALL
)
SELECT year, subreddit, word,
    CASE
        WHEN rows_in_b = 0 THEN 'only_a'
        WHEN rows_in_a = 0 THEN 'only_b'
        WHEN rows_in_a > 1 OR rows_in_b > 1 THEN 'repeated'
        WHEN changes IS NOT NULL THEN 'changed'
    END AS status,
    rows_in_a, rows_in_b, if(status = 'changed', changes, NULL) AS changed_columns
FROM words
WHERE status IS NOT NULL
