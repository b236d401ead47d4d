-- Each word of a subreddit that is active in a year and the one before, with both years' figures.
WITH now AS ({{word_frequencies}}),
before AS (
    SELECT try_cast(year::BIGINT + 1 AS INTEGER) AS year, subreddit, word, rank AS previous_rank,
        relative_frequency AS previous_frequency
    FROM now
)
SELECT *
FROM (FROM now FULL JOIN before USING (year, subreddit, word))
WINDOW pair AS (PARTITION BY year, subreddit)
QUALIFY count(rank) OVER pair > 0 AND count(previous_rank) OVER pair > 0
