SELECT * EXCLUDE (delivered_on)
FROM (FROM forum_comments UNION ALL BY NAME FROM comment_updates)
QUALIFY row_number() OVER (
    PARTITION BY comment_id ORDER BY fetched_at DESC, delivered_on DESC NULLS LAST
) = 1
