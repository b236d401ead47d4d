WITH raw AS (FROM forum_comments),
sized AS (
    SELECT clean_year AS year, if(fault IS NULL, len({{body_tokens}}), 0) AS tokens
    FROM ({{parsed_rows}})
)
SELECT year, count(*) FILTER (tokens > 0) AS stored_rows, sum(tokens)::BIGINT AS stored_tokens,
    count(*) FILTER (tokens = 0) AS quarantined_rows
FROM sized
GROUP BY year
