-- Every step from the table `features` to the blended signal, under the parameters on each row.
WITH inputs AS (
    SELECT *,
           close / lag(close, mom_lookback) OVER history - 1 AS long_return,
           close / lag(close, rev_lookback) OVER history - 1 AS short_return,
           if(row_number() OVER history >= vol_lookback,
              stddev_samp(ret_1d) OVER (history ROWS vol_lookback - 1 PRECEDING), 0) AS volatility
    FROM features
    WINDOW history AS (PARTITION BY variant, ticker ORDER BY date)
),
scores AS (
    SELECT *,
           CASE WHEN count(long_return) OVER recent < z_window THEN NULL
                WHEN min(long_return) OVER recent = max(long_return) OVER recent THEN 0
                ELSE (long_return - avg(long_return) OVER recent)
                     / (stddev_samp(long_return) OVER recent + 1e-12) END AS z_trend,
           CASE WHEN count(short_return) OVER recent < z_window THEN NULL
                WHEN min(short_return) OVER recent = max(short_return) OVER recent THEN 0
                ELSE (avg(short_return) OVER recent - short_return)
                     / (stddev_samp(short_return) OVER recent + 1e-12) END AS z_reversion,
           CASE WHEN count(sent_mean) OVER recent < z_window THEN NULL
                WHEN min(sent_mean) OVER recent = max(sent_mean) OVER recent THEN 0
                ELSE (sent_mean - avg(sent_mean) OVER recent)
                     / (stddev_samp(sent_mean) OVER recent + 1e-12) END AS z_sentiment
    FROM inputs
    WINDOW recent AS (PARTITION BY variant, ticker ORDER BY date ROWS z_window - 1 PRECEDING)
)
SELECT *,
       sign(z_trend) * least(abs(z_trend), 3) AS alpha_trend,
       sign(z_reversion) * least(abs(z_reversion), 3) AS alpha_reversion,
       sign(z_sentiment) * least(abs(z_sentiment), 3) AS alpha_sentiment,
       if(volatility > vol_regime_threshold, 'risk_off', 'risk_on') AS regime,
       alpha_trend * if(regime = 'risk_on', 0.6e0, 0.2e0) AS trend_part,
       alpha_reversion * if(regime = 'risk_on', 0.2e0, 0.6e0) AS reversion_part,
       alpha_sentiment * 0.2e0 AS sentiment_part,
       trend_part + reversion_part + sentiment_part AS alpha_combined
FROM scores
