WITH now AS (SELECT year, word, occurrences AS current FROM ({{yearly_word_counts}})),
before AS (SELECT try_cast(year::BIGINT + 1 AS INTEGER) AS year, word, current AS previous FROM now),
paired AS (
    SELECT year, word, coalesce(current, 0) AS occurrences,
        coalesce(previous, 0) AS previous_occurrences,
        sum(current) OVER (PARTITION BY year) AS tokens,
        sum(previous) OVER (PARTITION BY year) AS previous_tokens,
        occurrences * previous_tokens - previous_occurrences * tokens AS gain
    FROM now FULL JOIN before USING (year, word)
)
SELECT year, word, if(gain > 0, 'rising', 'falling') AS direction, occurrences, previous_occurrences,
    occurrences / tokens - previous_occurrences / previous_tokens AS change,
    row_number() OVER (PARTITION BY year, direction ORDER BY abs(gain) DESC, word)::INT AS rank
FROM paired
WHERE gain <> 0
QUALIFY rank <= 20
