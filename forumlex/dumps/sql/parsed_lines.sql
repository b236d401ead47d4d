WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(?s)(("([^"\\]|\\.)*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(line || ',', '(?s)("([^"\\]|\\.)*"|[^",]*),', 1),
                lambda f: if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)
            )
        END AS fields
    FROM dump_lines
)
FROM ({{records_by_header}})
