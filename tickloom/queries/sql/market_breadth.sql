SELECT date, count(*) AS n_tickers,
       avg((regime = 'risk_off')::DOUBLE) AS risk_off_share,
       avg(liquidity_ok) AS liquid_share,
       count(*) FILTER (regime = 'risk_off' AND previous = 'risk_on') AS entered_risk_off,
       avg(ret_1d) AS mean_return, avg(target_weight_raw) AS mean_target,
       avg(alpha_combined) AS mean_alpha, median(vol_21d) AS median_vol
FROM (
    SELECT *, lag(regime) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM {strategy_steps}
)
GROUP BY date
