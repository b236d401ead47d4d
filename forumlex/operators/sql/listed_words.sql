SELECT DISTINCT list_name, lower(entry) AS word
FROM (
    SELECT list_name, regexp_replace(word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS entry
    FROM word_lists
)
WHERE entry <> ''
