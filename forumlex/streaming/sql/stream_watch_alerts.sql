SELECT DISTINCT *
FROM (SELECT comment_id, subreddit, unnest(tokens) AS word FROM ({{kept_comments}}))
WHERE word IN (SELECT word FROM ({{listed_words}}) WHERE list_name = 'watch')
