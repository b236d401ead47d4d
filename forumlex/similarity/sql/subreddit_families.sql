WITH RECURSIVE links AS MATERIALIZED (FROM ({{signature_overlaps}}) WHERE shared_words >= 5),
reachable AS (
    (SELECT DISTINCT subreddit, subreddit AS other FROM ({{kept_comments}}))
    UNION
    SELECT reachable.subreddit, neighbour FROM reachable JOIN links ON other = links.subreddit
)
SELECT subreddit, min(other) AS family, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE links.subreddit = reachable.subreddit) AS links
FROM reachable
GROUP BY subreddit
