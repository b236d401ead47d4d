SELECT subreddit, word, count(*) AS occurrences
FROM (SELECT subreddit, unnest(tokens) AS word FROM ({{kept_comments}}))
GROUP BY ALL
