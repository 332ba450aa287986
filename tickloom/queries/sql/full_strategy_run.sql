-- News outside a scope needs no filter here: it meets no bar.
WITH scoped_bars AS (
    SELECT bars.*, 0 AS ingest_seq
    FROM {downloaded_bars} AS bars JOIN run_scopes USING (ticker)
    WHERE date BETWEEN start_date AND end_date
)
SELECT * FROM (
    WITH raw_bars AS (SELECT * FROM scoped_bars), raw_news AS (SELECT * FROM {ingest_news})
    SELECT * FROM {strategy_metrics}
)
