WITH counts AS (
    SELECT year, subreddit, word, occurrences AS here, total_tokens AS all_here,
        (sum(occurrences) OVER (PARTITION BY year, word) - here)::BIGINT AS rest,
        (sum(occurrences) OVER (PARTITION BY year) - all_here)::BIGINT AS all_rest,
        (here + rest) / (all_here + all_rest) AS rate
    FROM ({{word_frequencies}})
)
SELECT year, subreddit, word, here AS occurrences, rest AS occurrences_elsewhere,
    2 * (here * ln(here / (all_here * rate)) + if(rest = 0, 0, rest * ln(rest / (all_rest * rate))))
        AS log_likelihood
FROM counts
WHERE here >= 5 AND all_rest > 0 AND here * all_rest > rest * all_here AND log_likelihood >= 15.13
