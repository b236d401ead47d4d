-- The figures of every year and subreddit in the relation kept.
SELECT year, subreddit, count(*) AS comments, avg(score) AS avg_score,
    sum(len(tokens))::BIGINT AS total_tokens
FROM kept
GROUP BY ALL
