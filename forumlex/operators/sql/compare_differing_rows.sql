SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency,
    rank, count(*) FILTER (side = 'a') AS copies_in_a, count(*) FILTER (side = 'b') AS copies_in_b
FROM ({{both_saved_runs}})
GROUP BY ALL
HAVING copies_in_a <> copies_in_b
