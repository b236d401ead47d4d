-- The kept comments of the relation raw.
SELECT *, {{body_tokens}} AS tokens FROM ({{valid_rows}}) WHERE len(tokens) > 0
