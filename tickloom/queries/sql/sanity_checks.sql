WITH counts AS (
    SELECT ticker, count(*) AS n_rows,
           count(*) FILTER (date IS NULL) AS null_dates,
           count(*) FILTER (date < previous_date) AS decreasing_dates,
           count(*) FILTER (close <= 0) AS bad_closes,
           count(*) FILTER (exec_cost_bps < 0) AS negative_costs
    FROM (
        SELECT *, lag(date IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ingest_seq) AS previous_date
        FROM target_feed
    )
    GROUP BY ticker
)
SELECT *,
       CASE WHEN null_dates > 0 THEN 'null_dates'
            WHEN decreasing_dates > 0 THEN 'decreasing_dates'
            WHEN bad_closes > 0 THEN 'bad_closes'
            WHEN negative_costs > 0 THEN 'negative_costs' END AS first_failure,
       first_failure IS NULL AS passed
FROM counts
