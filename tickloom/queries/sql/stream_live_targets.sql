SELECT * EXCLUDE (ret_1d) FROM {portfolio_targets} QUALIFY date = max(date) OVER (PARTITION BY ticker)
