WITH kept AS (
    SELECT regexp_replace(author, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS author, score, tokens
    FROM ({{kept_comments}})
),
authors AS (
    SELECT author, count(*) AS comments, avg(score) AS avg_score,
        sum(len(tokens))::BIGINT AS total_tokens
    FROM kept WHERE author <> '' GROUP BY ALL
),
counts AS (
    SELECT author, word, count(*) AS occurrences
    FROM (SELECT author, unnest(tokens) AS word FROM kept) GROUP BY ALL
)
SELECT author, comments, avg_score, word, occurrences, total_tokens,
    occurrences / total_tokens AS relative_frequency,
    row_number() OVER (PARTITION BY author ORDER BY occurrences DESC, word)::INT AS rank
FROM counts JOIN authors USING (author)
QUALIFY rank <= 10
