WITH raw AS (
    FROM forum_comments
    UNION ALL BY NAME
    FROM comment_updates ANTI JOIN forum_comments USING (comment_id)
)
SELECT year, subreddit, word, count(*) AS occurrences, count(delivered_on) AS added
FROM (SELECT year, subreddit, delivered_on, unnest(tokens) AS word FROM ({{kept_rows}}))
GROUP BY ALL
