WITH raw AS (FROM forum_comments) FROM ({{kept_rows}})
