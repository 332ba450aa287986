WITH blends AS (
    SELECT *, unnest(map_entries(MAP {
        'full': alpha_combined,
        'no_trend': reversion_part + sentiment_part,
        'no_reversion': trend_part + sentiment_part,
        'no_sentiment': trend_part + reversion_part,
        'no_gate': 0.6e0 * alpha_trend + 0.2e0 * alpha_reversion + sentiment_part,
        'no_alpha': 0e0
    })) AS blend
    FROM (
        WITH features AS (SELECT * FROM {feature_store}, {default_config})
        SELECT * FROM {configured_signals}
    )
),
alphas AS (
    SELECT * REPLACE (blend.key AS variant,
                      if(alpha_combined IS NULL, 0, blend.value) AS alpha_combined)
    FROM blends
),
targets AS (SELECT *, 0 AS ingest_seq FROM {configured_sizing}),
ledger AS (SELECT * FROM {booked_accounts})
SELECT ticker, variant, total_return, sharpe, max_drawdown, avg_turnover, total_cost,
       total_return - max(total_return) FILTER (variant = 'full') OVER (PARTITION BY ticker)
           AS return_change
FROM {account_metrics}
