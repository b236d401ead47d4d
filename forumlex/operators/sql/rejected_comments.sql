WITH raw AS (FROM forum_comments)
SELECT comment_id, subreddit, body, score, year, coalesce(fault, 'no_tokens') AS reason
FROM ({{parsed_rows}})
WHERE fault IS NOT NULL OR len({{body_tokens}}) = 0
