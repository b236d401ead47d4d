SELECT year, subreddit, comments, comments / sum(comments) OVER (PARTITION BY year) AS share,
    top_word, row_number() OVER (PARTITION BY year ORDER BY comments DESC, subreddit)::INT AS rank
FROM (SELECT year, subreddit, comments, word AS top_word FROM ({{top_words}}) WHERE rank = 1)
QUALIFY rank <= 10
