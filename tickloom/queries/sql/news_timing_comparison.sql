WITH runs AS (
    SELECT 'same_day' AS variant, ticker, date, sent_mean FROM {feature_store}
    UNION ALL
    SELECT 'next_session', ticker, date, sent_mean FROM {next_session_sentiment}
),
features AS (
    SELECT *
    FROM runs JOIN {returns_panel} USING (ticker, date),
         (SELECT * EXCLUDE (variant) FROM {default_config})
),
alphas AS (SELECT * FROM {configured_signals}),
targets AS (SELECT *, 0 AS ingest_seq FROM {configured_sizing}),
ledger AS MATERIALIZED (SELECT * FROM {booked_accounts}),
gaps AS (
    SELECT ticker, max(position_weight) - min(position_weight) AS gap FROM ledger GROUP BY ticker, date
)
SELECT ticker,
       max(total_return) FILTER (variant = 'same_day') AS same_day_return,
       max(total_return) FILTER (variant = 'next_session') AS next_session_return,
       max(sharpe) FILTER (variant = 'same_day') AS same_day_sharpe,
       max(sharpe) FILTER (variant = 'next_session') AS next_session_sharpe,
       max(mean_gap) AS mean_weight_gap
FROM {account_metrics}
JOIN (SELECT ticker, avg(gap) AS mean_gap FROM gaps GROUP BY ticker) USING (ticker)
GROUP BY ticker
