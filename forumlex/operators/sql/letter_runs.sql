-- The runs of a-z in the lower-cased column body, outside links.
regexp_extract_all(
    regexp_replace(lower(replace(body, 'İ', 'i' || chr(775))), 'http[^\x09-\x0D ]+', ' ', 'g'),
    '[a-z]+'
)
