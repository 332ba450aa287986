WITH days AS (
    SELECT ticker, row_no, trade_cost, strategy_ret_1d,
           lag(regime) OVER history AS known_regime,
           nav - lag(nav) OVER history AS gain,
           lag(position_weight) OVER history AS held
    FROM {strategy_accounts}
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, known_regime AS regime, count(*) AS n_days, sum(gain) AS pnl,
       sum(trade_cost) AS total_cost, avg(held) AS avg_weight,
       avg(strategy_ret_1d) AS avg_daily_return, {sharpe_of_returns} AS sharpe
FROM days
WHERE row_no > 1
GROUP BY ticker, known_regime
