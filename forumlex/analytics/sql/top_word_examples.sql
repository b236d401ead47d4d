WITH uses AS (
    SELECT year, subreddit, unnest(list_distinct(tokens)) AS word, comment_id, score, body
    FROM ({{kept_comments}}) WHERE isfinite(score)
)
SELECT year, subreddit, word, rank, comment_id, score, body
FROM ({{top_words}}) LEFT JOIN uses USING (year, subreddit, word)
QUALIFY row_number() OVER (
    PARTITION BY year, subreddit, word ORDER BY score DESC, comment_id, body
) = 1
