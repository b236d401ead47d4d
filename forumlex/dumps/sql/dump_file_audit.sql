WITH parsed AS ({{parsed_lines}}),
raw AS (FROM parsed WHERE is_data),
kept AS ({{kept_rows}})
SELECT file_name,
    coalesce(array_to_string(list_filter(
        ['subreddit', 'body', 'score', 'year'],
        lambda name: header IS NULL OR NOT list_contains(header, name)
    ), ','), '') AS missing_columns,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND NOT well_formed) AS malformed_lines,
    count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > len(header)) AS long_lines,
    count(tokens) AS kept_comments
FROM (SELECT DISTINCT file_name FROM dump_lines)
LEFT JOIN parsed USING (file_name)
LEFT JOIN (SELECT file_name, line_no, tokens FROM kept) USING (file_name, line_no)
GROUP BY file_name, header
