WITH phrases AS (
    SELECT year, subreddit, phrase_length, unnest(list_transform(
        range(1, len(tokens) - phrase_length + 2),
        lambda start: array_to_string(tokens[start:start + phrase_length - 1], ' ')
    )) AS phrase
    FROM (SELECT year, subreddit, tokens, unnest([2, 3]) AS phrase_length FROM ({{kept_comments}}))
)
SELECT *, sum(occurrences) OVER (PARTITION BY year, subreddit, phrase_length)::BIGINT AS total_phrases,
    row_number() OVER (
        PARTITION BY year, subreddit, phrase_length ORDER BY occurrences DESC, phrase
    )::INT AS rank
FROM (SELECT *, count(*) AS occurrences FROM phrases GROUP BY ALL)
QUALIFY rank <= 10
