WITH marked AS (
    SELECT ticker, date, row_no, drawdown,
           max(row_no) FILTER (NOT coalesce(drawdown < -1e-9, false)) OVER history AS last_dry_row,
           lead(date) OVER history AS next_date
    FROM {feed_accounts}
    WINDOW history AS (PARTITION BY ticker ORDER BY row_no)
),
under_water AS (
    SELECT *, min(drawdown) OVER (PARTITION BY ticker, last_dry_row) AS depth
    FROM marked
    WHERE drawdown < -1e-9
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY last_dry_row))::INT AS episode_no,
       min(date) AS start_date,
       min(date) FILTER (drawdown <= depth + 1e-9) AS trough_date,
       last(next_date ORDER BY row_no) AS recovery_date,
       count(*) AS n_rows, depth
FROM under_water
GROUP BY ticker, last_dry_row, depth
