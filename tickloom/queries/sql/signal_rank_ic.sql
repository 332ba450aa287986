WITH pairs AS (
    SELECT date, signal, round(value, 9) AS x, round(fwd_ret_5d, 9) AS y
    FROM {alpha_signals}
    UNPIVOT (value FOR signal IN (alpha_trend, alpha_reversion, alpha_sentiment, alpha_combined))
    WHERE fwd_ret_5d IS NOT NULL
),
ranked AS (
    SELECT date, signal,
           rank() OVER (PARTITION BY date, signal ORDER BY x)
               + (count(*) OVER (PARTITION BY date, signal, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY date, signal ORDER BY y)
               + (count(*) OVER (PARTITION BY date, signal, y) - 1) / 2 AS y_rank
    FROM pairs
)
SELECT date, signal, count(*) AS n_tickers,
       CASE WHEN count(*) >= 3 AND min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
            THEN corr(x_rank, y_rank) END AS rank_ic
FROM ranked
GROUP BY date, signal
