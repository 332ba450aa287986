SELECT ticker,
       product(1 + strategy_ret_1d) - 1 AS strategy_return,
       product(1 + ret_1d) - 1 AS hold_return,
       strategy_return - hold_return AS excess_return,
       sqrt(252) * stddev_samp(strategy_ret_1d - ret_1d) AS tracking_error,
       if(stddev_samp(ret_1d) >= 1e-12, regr_slope(strategy_ret_1d, ret_1d), NULL) AS beta
FROM {feed_accounts}
WHERE row_no > 1
GROUP BY ticker
