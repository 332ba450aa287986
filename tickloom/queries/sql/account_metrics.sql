-- The metrics of each account in the table `ledger`.
SELECT variant, ticker, count(*) AS n_days,
       arg_max(nav, row_no) / nullif(arg_min(nav, row_no), 0) - 1 AS total_return,
       if(total_return >= -1, pow(1 + total_return, 252 / n_days) - 1, NULL) AS annual_return,
       stddev_samp(strategy_ret_1d) * sqrt(252) AS annual_vol,
       {sharpe_of_returns} AS sharpe,
       min(drawdown) AS max_drawdown,
       avg(turnover) AS avg_turnover,
       sum(trade_cost) AS total_cost,
       arg_max(nav, row_no) AS final_nav,
       avg((strategy_ret_1d > 1e-12)::DOUBLE) AS win_rate,
       avg(strategy_ret_1d) AS avg_daily_return
FROM ledger
GROUP BY variant, ticker
