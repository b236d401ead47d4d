WITH counted AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
        sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no) - quotes AS quotes_before
    FROM dump_lines
),
assigned AS (
    SELECT *,
        max(if(quotes_before % 2 = 0, line_no, NULL))
            OVER (PARTITION BY file_name ORDER BY line_no) AS first_line
    FROM counted
),
joined AS (
    SELECT file_name, first_line, count(*) AS line_count,
        string_agg(line, chr(10) ORDER BY line_no) AS line
    FROM assigned GROUP BY ALL
),
split AS (
    SELECT file_name, first_line AS line_no, line_count, line,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1),
                lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            )
        END AS fields
    FROM joined
)
SELECT file_name, line_no, line_count, well_formed, subreddit, body, score, year
FROM ({{records_by_header}})
WHERE is_data
