WITH counts AS (
    SELECT *, count(*) OVER (PARTITION BY year, word) AS subreddits_using,
        count(DISTINCT subreddit) OVER (PARTITION BY year) AS subreddits
    FROM ({{word_frequencies}})
)
SELECT year, subreddit, word, occurrences, subreddits_using,
    relative_frequency * ln(subreddits / subreddits_using) AS weight,
    row_number() OVER (
        PARTITION BY year, subreddit ORDER BY round(weight, 12) DESC, word
    )::INT AS rank
FROM counts
WHERE subreddits_using < subreddits
QUALIFY row_number() OVER (PARTITION BY year, subreddit ORDER BY round(weight, 12) DESC, word) <= 10
