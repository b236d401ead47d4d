WITH spellings AS (
    SELECT subreddit,
        translate(subreddit, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || chr(160), 'abcdefghijklmnopqrstuvwxyz')
            AS folded_name,
        count(*) AS comments
    FROM ({{kept_comments}}) GROUP BY ALL
)
SELECT *, sum(comments) OVER (PARTITION BY folded_name)::BIGINT AS all_comments,
    first_value(subreddit) OVER (PARTITION BY folded_name ORDER BY comments DESC, subreddit)
        AS main_spelling
FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
