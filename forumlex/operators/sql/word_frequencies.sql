WITH kept AS ({{kept_comments}}) SELECT * EXCLUDE (comments, avg_score) FROM ({{ranking_of_kept}})
