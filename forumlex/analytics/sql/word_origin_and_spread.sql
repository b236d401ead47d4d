WITH adoptions AS (
    SELECT word, subreddit, min(created_at) AS adopted, max(created_at) AS last_used
    FROM (SELECT subreddit, created_at, unnest(tokens) AS word FROM ({{kept_comments}}))
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT word, first(subreddit ORDER BY adopted, subreddit) AS first_subreddit,
    min(adopted)::DATE AS first_date, max(last_used)::DATE AS last_date, count(*) AS subreddits,
    (list(adopted::DATE ORDER BY adopted)[5] - first_date)::INT AS days_to_fifth
FROM adoptions
GROUP BY word
