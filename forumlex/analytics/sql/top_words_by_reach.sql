WITH numbered AS (
    SELECT row_number() OVER () AS comment, year, subreddit, tokens,
        nullif(regexp_replace(author, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS author
    FROM ({{kept_comments}})
),
reach AS (
    SELECT year, subreddit, word, count(DISTINCT author) AS authors,
        count(DISTINCT comment) AS word_comments, count(*) AS occurrences
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS word FROM numbered) GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY year, subreddit ORDER BY authors DESC, word_comments DESC, word
)::INT AS rank
FROM reach
QUALIFY rank <= 10
