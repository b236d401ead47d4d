WITH raw AS ({{comment_upsert}}), kept AS ({{kept_rows}}) FROM ({{activity_of_kept}})
