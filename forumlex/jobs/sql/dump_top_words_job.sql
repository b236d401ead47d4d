WITH raw AS ({{dump_line_records}}), kept AS ({{kept_rows}})
FROM ({{ranking_of_kept}}) WHERE rank <= 10
