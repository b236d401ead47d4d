SELECT subreddit, unnest(tokens[:-2]) AS first_word, unnest(tokens[2:]) AS second_word
FROM ({{kept_comments}})
WHERE len(tokens) > 1
