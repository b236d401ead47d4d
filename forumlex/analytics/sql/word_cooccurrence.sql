WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS comment, tokens FROM ({{kept_comments}})
),
uses AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS comments
    FROM (SELECT comment, unnest(list_distinct(tokens)) AS word FROM numbered)
),
pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS together,
        a.comments AS comments_a, b.comments AS comments_b
    FROM uses a JOIN uses b ON a.comment = b.comment AND a.word < b.word
    GROUP BY ALL
)
SELECT *, together * (SELECT count(*) FROM numbered) / (comments_a * comments_b) AS lift
FROM pairs
WHERE together >= 3 AND 1000 * together >= (SELECT count(*) FROM numbered)
