WITH raw AS (FROM forum_comments)
SELECT comment_id, year, subreddit, score, body FROM ({{valid_rows}})
