WITH stop AS (
    SELECT list(word) AS words FROM (
        SELECT word FROM ({{listed_words}}) WHERE list_name = 'stop'
        UNION
        SELECT unnest(regexp_extract_all(
            'about also and are because been but can deleted did does for from had has have how
            http just like more most other really removed she some still that the their these
            they this those was well were what when where why will with you your', '[a-z]+'
        ))
    )
),
kept AS (
    SELECT year, subreddit, score,
        list_filter({{letter_runs}}, lambda run: length(run) >= 3 AND run NOT IN words) AS tokens
    FROM (SELECT *, (SELECT words FROM stop) AS words FROM ({{valid_comments}}))
    WHERE len(tokens) > 0
)
FROM ({{ranking_of_kept}}) WHERE rank <= 25
