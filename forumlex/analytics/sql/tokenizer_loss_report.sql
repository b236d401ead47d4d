WITH measured AS (
    SELECT year, subreddit, {{letter_runs}} AS runs, len({{body_tokens}}) AS tokens,
        len(list_filter(runs, lambda run: length(run) < 5)) AS short,
        len(regexp_extract_all(lower(body), 'http[^\x09-\x0D ]+')) AS links
    FROM ({{valid_comments}})
)
SELECT year, subreddit, count(*) AS valid_comments, count(*) FILTER (tokens = 0) AS emptied_comments,
    sum(links)::BIGINT AS links, sum(short)::BIGINT AS short_words,
    sum(len(runs) - short - tokens)::BIGINT AS stop_words, sum(tokens)::BIGINT AS total_tokens
FROM measured
GROUP BY ALL
