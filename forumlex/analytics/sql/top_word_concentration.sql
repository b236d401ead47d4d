WITH uses AS (
    SELECT year, subreddit, unnest(tokens) AS word,
        regexp_replace(author, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS leading_author
    FROM ({{kept_comments}})
),
heaviest AS (
    SELECT *, count(*) AS uses FROM uses WHERE leading_author <> ''
    GROUP BY year, subreddit, word, leading_author
    QUALIFY row_number() OVER (
        PARTITION BY year, subreddit, word ORDER BY count(*) DESC, leading_author
    ) = 1
)
SELECT year, subreddit, word, occurrences, rank, leading_author, uses / occurrences AS author_share
FROM ({{top_words}}) LEFT JOIN heaviest USING (year, subreddit, word)
