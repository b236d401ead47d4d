WITH signatures AS (
    FROM ({{subreddit_word_weights}})
    QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY round(weight, 6) DESC, word) <= 25
),
scaled AS (
    SELECT subreddit, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY subreddit)) AS weight
    FROM signatures
)
SELECT a.subreddit, b.subreddit AS neighbour, sum(a.weight * b.weight) AS similarity,
    count(*)::INT AS shared_words
FROM scaled a JOIN scaled b ON a.word = b.word AND a.subreddit <> b.subreddit
GROUP BY ALL
