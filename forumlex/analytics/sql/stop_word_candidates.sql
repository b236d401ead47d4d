WITH ranked AS ({{word_frequencies}}),
all_groups AS (SELECT count(DISTINCT (year, subreddit)) FROM ranked)
SELECT word, count(*) FILTER (rank <= 10) AS groups_listing, count(*) AS groups_using,
    groups_listing / (FROM all_groups) AS listed_share, sum(occurrences)::BIGINT AS occurrences
FROM ranked
GROUP BY word
HAVING 50 * groups_listing >= (FROM all_groups)
