-- The valid rows of the relation raw, trimmed and typed.
SELECT * EXCLUDE (clean_subreddit, clean_body, clean_score, clean_year, fault) REPLACE (
    clean_subreddit AS subreddit, clean_body AS body, clean_score AS score, clean_year AS year
)
FROM ({{parsed_rows}})
WHERE fault IS NULL
