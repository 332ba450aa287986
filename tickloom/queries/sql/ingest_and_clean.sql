WITH raw_news AS (SELECT * FROM {ingest_news}),
kept_bars AS (
    SELECT ticker, count(*) AS bars_kept, min(date) AS first_date, max(date) AS last_date
    FROM {downloaded_bars} JOIN run_scopes USING (ticker)
    WHERE date BETWEEN start_date AND end_date
    GROUP BY ticker
),
kept_news AS (
    SELECT ticker, count(*) AS articles_kept
    FROM {clean_news} JOIN run_scopes USING (ticker)
    WHERE date BETWEEN start_date AND end_date
    GROUP BY ticker
)
SELECT ticker,
       coalesce(bars_read, 0) AS bars_read, coalesce(bars_kept, 0) AS bars_kept,
       coalesce(articles_read, 0) AS articles_read, coalesce(articles_kept, 0) AS articles_kept,
       first_date, last_date, if(first_date IS NULL, 'no_bars', 'ok') AS status
FROM run_scopes
LEFT JOIN (SELECT ticker, count(*) AS bars_read FROM {ingest_bars} GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS articles_read FROM raw_news GROUP BY ticker) USING (ticker)
LEFT JOIN kept_bars USING (ticker)
LEFT JOIN kept_news USING (ticker)
