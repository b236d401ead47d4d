WITH runs AS ({{both_saved_runs}}),
a AS (SELECT * EXCLUDE (side) FROM runs WHERE side = 'a'),
b AS (SELECT * EXCLUDE (side) FROM runs WHERE side = 'b')
SELECT *, only_in_a + only_in_b = 0 AS identical
FROM (
    SELECT (SELECT count(*) FROM (FROM a EXCEPT ALL FROM b)) AS only_in_a,
        (SELECT count(*) FROM (FROM b EXCEPT ALL FROM a)) AS only_in_b
)
