WITH RECURSIVE adjacent AS (FROM ({{adjacent_words}}) WHERE first_word <> second_word),
links AS MATERIALIZED (
    SELECT subreddit, word, neighbour,
        count(*) / sum(count(*)) OVER (PARTITION BY subreddit, word) AS share
    FROM (
        SELECT subreddit, first_word AS word, second_word AS neighbour FROM adjacent
        UNION ALL
        SELECT subreddit, second_word, first_word FROM adjacent
    )
    GROUP BY subreddit, word, neighbour
),
iterations AS (
    (SELECT DISTINCT 0 AS step, subreddit, word, 1::DOUBLE AS centrality FROM links)
    UNION ALL
    SELECT step + 1, subreddit, neighbour, 0.15 + 0.85 * sum(centrality * share)
    FROM iterations JOIN links USING (subreddit, word)
    WHERE step < 20
    GROUP BY ALL
)
SELECT subreddit, word, centrality,
    row_number() OVER (PARTITION BY subreddit ORDER BY round(centrality, 6) DESC, word)::INT AS rank
FROM iterations
WHERE step = 20
QUALIFY rank <= 10
