WITH now AS (SELECT year, subreddit, comments AS current FROM ({{group_activity}})),
before AS (
    SELECT try_cast(year::BIGINT + 1 AS INTEGER) AS year, subreddit, current AS previous FROM now
),
paired AS (
    SELECT year, subreddit, coalesce(current, 0) AS comments,
        coalesce(previous, 0) AS previous_comments
    FROM now FULL JOIN before USING (year, subreddit)
)
SELECT *, (comments - previous_comments) / nullif(previous_comments, 0) AS growth,
    CASE
        WHEN comments = 0 THEN 'silent'
        WHEN previous_comments > 0 THEN 'continued'
        WHEN EXISTS (FROM now WHERE now.subreddit = paired.subreddit AND now.year < paired.year)
            THEN 'returned'
        ELSE 'new'
    END AS status
FROM paired
WHERE year IN (SELECT year FROM now)
