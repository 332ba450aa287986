WITH all_bars AS MATERIALIZED (SELECT *, 0 AS ingest_seq FROM {bars_download_upsert}),
all_news AS MATERIALIZED (
    SELECT * FROM raw_news
    UNION ALL BY NAME
    SELECT * REPLACE (ingest_seq + (SELECT coalesce(max(ingest_seq), 0) FROM raw_news) AS ingest_seq)
    FROM {ingest_news}
),
first_run AS MATERIALIZED (SELECT ticker, date, nav AS previous_nav FROM {strategy_ledger})
SELECT *
FROM (
    WITH raw_bars AS (SELECT * FROM all_bars), raw_news AS (SELECT * FROM all_news)
    SELECT * FROM {strategy_ledger}
) LEFT JOIN first_run USING (ticker, date)
