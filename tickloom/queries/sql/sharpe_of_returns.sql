-- An aggregate expression: the Sharpe ratio of the column `strategy_ret_1d`.
CASE WHEN stddev_samp(strategy_ret_1d) < 1e-12 THEN 0
     ELSE sqrt(252) * avg(strategy_ret_1d) / stddev_samp(strategy_ret_1d) END
