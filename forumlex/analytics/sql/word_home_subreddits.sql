SELECT word, subreddit, occurrences,
    occurrences / sum(occurrences) OVER (PARTITION BY word) AS share_of_word,
    occurrences / sum(occurrences) OVER (PARTITION BY subreddit) AS relative_frequency,
    row_number() OVER (PARTITION BY word ORDER BY occurrences DESC, subreddit)::INT AS rank
FROM ({{subreddit_word_counts}})
QUALIFY rank <= 3
