WITH spellings AS (SELECT relative_frequency AS spelling FROM saved_run_b),
judged AS (
    SELECT *, try_cast(rank AS BIGINT) AS place, try_cast(occurrences AS BIGINT) AS uses,
        uses / try_cast(total_tokens AS BIGINT) AS share,
        count(*) OVER (PARTITION BY year, subreddit) AS group_rows,
        coalesce(
            year <> '' AND subreddit <> '' AND avg_score <> '' AND word <> '' AND isfinite(number)
            AND len(list_filter(
                [comments, occurrences, total_tokens, rank],
                lambda text: regexp_full_match(text, '[0-9]{1,18}') AND try_cast(text AS BIGINT) > 0
            )) = 4,
            false
        ) AS is_readable
    FROM saved_run_b LEFT JOIN ({{parsed_numbers}}) ON relative_frequency = spelling
),
readable AS (FROM judged WHERE is_readable)
SELECT year, subreddit, 'unreadable_row' AS problem, group_rows FROM judged WHERE NOT is_readable
UNION
SELECT year, subreddit, 'repeated_word', group_rows FROM readable
GROUP BY ALL HAVING count(DISTINCT word) < count(*)
UNION
SELECT year, subreddit, 'bad_ranks', group_rows FROM readable
GROUP BY ALL HAVING list(place ORDER BY place) <> range(1, count(*) + 1)
UNION
SELECT year, subreddit, 'bad_order', group_rows
FROM readable a JOIN readable b USING (year, subreddit, group_rows)
WHERE a.place < b.place AND (a.uses < b.uses OR (a.uses = b.uses AND a.word > b.word))
UNION
SELECT year, subreddit, 'mixed_totals', group_rows FROM readable
GROUP BY ALL HAVING count(DISTINCT (comments, avg_score, total_tokens)) > 1
UNION
SELECT year, subreddit, 'bad_frequency', group_rows FROM readable
WHERE abs(number - share) > 1e-9 * share
