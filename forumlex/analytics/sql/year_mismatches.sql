WITH dated AS (
    SELECT year, year(created_at)::INT AS created_year, subreddit,
        count(*) OVER (PARTITION BY year) AS year_comments
    FROM ({{kept_comments}}) WHERE created_at IS NOT NULL
)
SELECT year, created_year, count(*) AS comments, count(DISTINCT subreddit) AS subreddits,
    count(*) / max(year_comments) AS share
FROM dated WHERE year <> created_year GROUP BY year, created_year
