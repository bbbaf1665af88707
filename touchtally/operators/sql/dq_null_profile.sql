WITH filled AS (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM deployments)
SELECT column_name, total_rows,
    total_rows - filled_rows AS null_rows,
    round(10000 * null_rows / nullif(total_rows, 0)) / 100 AS null_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled_rows)
