SELECT comment_id, year, subreddit, score, tokens FROM ({{kept_comments}})
