-- The uncut ranking of the relation kept.
SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens,
    occurrences / total_tokens AS relative_frequency,
    row_number() OVER (PARTITION BY year, subreddit ORDER BY occurrences DESC, word)::INT AS rank
FROM (
    SELECT year, subreddit, word, count(*) AS occurrences
    FROM (SELECT year, subreddit, unnest(tokens) AS word FROM kept)
    GROUP BY ALL
)
JOIN ({{activity_of_kept}}) USING (year, subreddit)
