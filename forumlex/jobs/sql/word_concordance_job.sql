WITH passages AS (SELECT comment_id, year, subreddit, {{letter_runs}} AS words FROM ({{kept_comments}})),
places AS (SELECT *, unnest(words) AS word, generate_subscripts(words, 1)::INT AS position FROM passages),
terms AS (
    SELECT word AS term, string_split(word, ' ') AS parts FROM ({{listed_words}}) WHERE list_name = 'watch'
)
SELECT term, comment_id, year, subreddit, position,
    coalesce(array_to_string(words[greatest(position - 5, 1):position - 1], ' '), '') AS left_context,
    coalesce(array_to_string(words[position + len(parts):position + len(parts) + 4], ' '), '') AS right_context
FROM places JOIN terms ON word = parts[1]
WHERE words[position:position + len(parts) - 1] = parts
