WITH outcomes AS (
    SELECT *, lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date) / close - 1 AS ret
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS horizon FROM {alpha_signals})
)
SELECT signal, regime, horizon, count(*) AS n_rows,
       CASE WHEN stddev_samp(value) >= 1e-12 AND stddev_samp(ret) >= 1e-12
            THEN corr(value, ret) END AS correlation,
       if(correlation IS NULL, NULL, regr_slope(ret, value)) AS slope
FROM outcomes
UNPIVOT (value FOR signal IN (alpha_trend, alpha_reversion, alpha_sentiment, alpha_combined))
WHERE ret IS NOT NULL
GROUP BY signal, regime, horizon
