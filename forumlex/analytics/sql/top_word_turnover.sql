SELECT year, subreddit, word, rank, previous_rank,
    CASE
        WHEN coalesce(previous_rank, 11) > 10 THEN 'entered'
        WHEN coalesce(rank, 11) > 10 THEN 'left'
        WHEN rank < previous_rank THEN 'up'
        WHEN rank > previous_rank THEN 'down'
        ELSE 'same'
    END AS movement
FROM ({{words_in_consecutive_years}})
WHERE rank <= 10 OR previous_rank <= 10
