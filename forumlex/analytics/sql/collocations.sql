SELECT *, log2(
    occurrences * sum(occurrences) OVER ()
    / (sum(occurrences) OVER (PARTITION BY first_word) * sum(occurrences) OVER (PARTITION BY second_word))
) AS pmi
FROM (SELECT first_word, second_word, count(*) AS occurrences FROM ({{adjacent_words}}) GROUP BY ALL)
QUALIFY occurrences >= 5
