WITH kept AS ({{kept_comments}}) FROM ({{ranking_of_kept}}) WHERE rank <= 10
