WITH dated AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, tokens,
        count(*) OVER (PARTITION BY month_start) AS comments
    FROM ({{kept_comments}}) WHERE created_at IS NOT NULL
),
counts AS (
    SELECT *, count(*) AS uses
    FROM (SELECT month_start, comments, unnest(list_distinct(tokens)) AS word FROM dated)
    GROUP BY ALL
)
SELECT now.month_start, now.word, now.uses AS word_comments,
    coalesce(before.uses, 0) AS previous_word_comments,
    now.uses * month_before.comments / ((previous_word_comments + 1) * now.comments) AS ratio
FROM counts now
JOIN (SELECT DISTINCT month_start, comments FROM dated) month_before
    ON month_before.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN counts before ON before.month_start = month_before.month_start AND before.word = now.word
WHERE now.uses >= 3 AND 200 * now.uses >= now.comments AND ratio >= 3
