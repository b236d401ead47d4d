WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY occurrences DESC, word)::INT AS rank
    FROM ({{yearly_word_counts}})
),
series AS (
    SELECT word, unnest((SELECT list(DISTINCT year) FROM ranked)) AS year
    FROM ({{listed_words}}) WHERE list_name = 'watch'
)
SELECT word, year, coalesce(occurrences, 0) AS occurrences, coalesce(subreddits, 0) AS subreddits,
    coalesce(occurrences * 1e6 / total_tokens, 0) AS per_million, rank
FROM series LEFT JOIN ranked USING (word, year)
