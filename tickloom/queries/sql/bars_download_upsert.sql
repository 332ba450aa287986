WITH stored AS (SELECT * FROM {clean_market}), fresh AS (SELECT * FROM {downloaded_bars})
SELECT fresh.*,
       CASE WHEN stored.close IS NULL THEN 'inserted'
            WHEN stored = fresh THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM fresh LEFT JOIN stored ON stored.ticker = fresh.ticker AND stored.date = fresh.date
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (ticker, date)
