SELECT subreddit, word,
    occurrences * ln(count(DISTINCT subreddit) OVER () / count(*) OVER (PARTITION BY word)) AS weight
FROM ({{subreddit_word_counts}})
QUALIFY weight > 0
