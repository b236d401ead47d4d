-- Every row of the relation raw, with its trimmed and parsed values beside the original ones.
WITH trimmed AS (
    SELECT *,
        regexp_replace(subreddit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clean_subreddit,
        regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clean_body,
        CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN try_cast(year AS INTEGER) END
            AS clean_year
    FROM raw
),
spellings AS (SELECT score AS spelling FROM raw)
SELECT trimmed.*, number AS clean_score,
    CASE
        WHEN coalesce(clean_subreddit, '') = '' THEN 'no_subreddit'
        WHEN coalesce(clean_body, '') = '' THEN 'no_body'
        WHEN clean_body IN ('[deleted]', '[removed]') THEN 'tombstone'
        WHEN number IS NULL THEN 'bad_score'
        WHEN clean_year IS NULL THEN 'bad_year'
    END AS fault
FROM trimmed LEFT JOIN ({{parsed_numbers}}) ON score = spelling
