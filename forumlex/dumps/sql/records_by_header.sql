-- Each row of the relation split, with its file's header and the four values picked by name.
SELECT *, fields IS NOT NULL AS well_formed,
    nullif(fields[list_position(header, 'subreddit')], '') AS subreddit,
    nullif(fields[list_position(header, 'body')], '') AS body,
    nullif(fields[list_position(header, 'score')], '') AS score,
    nullif(fields[list_position(header, 'year')], '') AS year
FROM (
    SELECT *, first_value(fields) OVER file AS header, row_number() OVER file > 1 AS is_data
    FROM split
    WHERE regexp_matches(line, '[^\x00-\x20]')
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
)
