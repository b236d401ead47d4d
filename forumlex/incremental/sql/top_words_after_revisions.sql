WITH raw AS ({{comment_upsert}}), kept AS ({{kept_rows}})
FROM ({{ranking_of_kept}}) WHERE rank <= 10
