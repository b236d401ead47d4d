SELECT *,
    row_number() OVER (PARTITION BY subreddit ORDER BY round(similarity, 9) DESC, neighbour)::INT
        AS rank
FROM ({{signature_overlaps}})
QUALIFY rank <= 5
