-- News outside a scope meets no bar, so only its count needs the filter.
WITH scoped_bars AS (
    SELECT bars.*, 0 AS ingest_seq
    FROM {clean_market} AS bars JOIN run_scopes USING (ticker)
    WHERE date BETWEEN start_date AND end_date
),
scoped_news AS (
    SELECT ticker, count(*) AS articles
    FROM {clean_news} JOIN run_scopes USING (ticker)
    WHERE date BETWEEN start_date AND end_date
    GROUP BY ticker
),
metrics AS (
    WITH raw_bars AS (SELECT * FROM scoped_bars) SELECT * FROM {strategy_metrics}
)
SELECT ticker,
       CASE WHEN bars IS NULL THEN 'no_bars' WHEN bars = 1 THEN 'too_short' ELSE 'ok' END AS status,
       coalesce(bars, 0) AS n_bars, coalesce(articles, 0) AS n_articles,
       metrics.* EXCLUDE (ticker, n_days)
FROM run_scopes
LEFT JOIN (SELECT ticker, count(*) AS bars FROM scoped_bars GROUP BY ticker) USING (ticker)
LEFT JOIN scoped_news USING (ticker)
LEFT JOIN metrics USING (ticker)
