SELECT year, subreddit, total_tokens, count(*) AS distinct_words,
    count(*) FILTER (occurrences = 1) AS single_use_words,
    sum(relative_frequency * log2(1 / relative_frequency)) AS entropy_bits,
    sum(occurrences) FILTER (rank <= 10) / total_tokens AS top_ten_share,
    min(rank) FILTER (2 * covered >= total_tokens)::BIGINT AS words_for_half
FROM (
    SELECT *, sum(occurrences) OVER (PARTITION BY year, subreddit ORDER BY rank) AS covered
    FROM ({{word_frequencies}})
)
GROUP BY year, subreddit, total_tokens
