SELECT 'a' AS side, nullif(COLUMNS(*), '') FROM saved_run_a
UNION ALL BY NAME
SELECT 'b' AS side, nullif(COLUMNS(*), '') FROM saved_run_b
