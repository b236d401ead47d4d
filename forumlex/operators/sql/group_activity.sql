WITH kept AS ({{kept_comments}}) FROM ({{activity_of_kept}})
