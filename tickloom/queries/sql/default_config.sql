SELECT 'default' AS variant,
       21 AS vol_lookback, 20 AS mom_lookback, 5 AS rev_lookback, 60 AS z_window,
       0.02e0 AS vol_regime_threshold, 1e0 AS max_position, 5e6 AS min_adv_dollars,
       0.1e0 AS vol_target, 10e0 AS base_cost_bps, 5e0 AS slip_bps,
       'W-FRI' AS rebalance_freq, 1e5 AS initial_capital, 0.25e0 AS max_turnover
