SELECT year, subreddit,
    sum(if(p > 0, p * log2(p / m), 0) + if(q > 0, q * log2(q / m), 0)) / 2 AS divergence,
    count(*) FILTER (p > 0 AND q > 0) AS shared_words,
    count(*) FILTER (q = 0) AS new_words,
    count(*) FILTER (p = 0) AS lost_words
FROM (
    SELECT year, subreddit, coalesce(relative_frequency, 0) AS p,
        coalesce(previous_frequency, 0) AS q, (p + q) / 2 AS m
    FROM ({{words_in_consecutive_years}})
)
GROUP BY ALL
