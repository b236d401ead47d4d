WITH listed AS (
    SELECT side, {'year': year, 'subreddit': subreddit} AS list, word,
        min(try_cast(rank AS INTEGER)) FILTER (regexp_full_match(rank, '[+-]?[0-9]+')) AS rank
    FROM ({{both_saved_runs}}) WHERE word IS NOT NULL GROUP BY side, year, subreddit, word
)
SELECT list.year, list.subreddit, count(a.side) AS words_in_a, count(b.side) AS words_in_b,
    count(a.side || b.side) AS shared_words,
    count(a.side || b.side) FILTER (a.rank IS DISTINCT FROM b.rank) AS moved_words,
    shared_words / count(*) AS overlap
FROM (FROM listed WHERE side = 'a') AS a
FULL JOIN (FROM listed WHERE side = 'b') AS b USING (list, word)
GROUP BY list.year, list.subreddit
