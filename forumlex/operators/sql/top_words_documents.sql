WITH labelled AS (
    SELECT regexp_replace(lang, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS lang,
        regexp_replace(source, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS source,
        text AS body
    FROM documents
),
kept AS (
    SELECT lang, source, {{body_tokens}} AS tokens
    FROM labelled WHERE lang <> '' AND source <> '' AND len(tokens) > 0
),
totals AS (
    SELECT lang, source, count(*) AS documents, sum(len(tokens))::BIGINT AS total_tokens
    FROM kept GROUP BY ALL
),
counts AS (
    SELECT lang, source, word, count(*) AS occurrences
    FROM (SELECT lang, source, unnest(tokens) AS word FROM kept) GROUP BY ALL
)
SELECT lang, source, documents, word, occurrences, total_tokens,
    occurrences / total_tokens AS relative_frequency,
    row_number() OVER (PARTITION BY lang, source ORDER BY occurrences DESC, word)::INT AS rank
FROM counts JOIN totals USING (lang, source)
QUALIFY rank <= 10
