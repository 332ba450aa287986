WITH configs AS (
    SELECT config_id AS variant, * EXCLUDE (config_id)
    FROM strategy_configs
    WHERE regexp_full_match(rebalance_freq, 'D|B|MS|ME|W-(MON|TUE|WED|THU|FRI|SAT|SUN)')
      AND least(vol_lookback, z_window) >= 2 AND least(mom_lookback, rev_lookback) >= 1
      AND initial_capital > 0
      AND list_bool_and([isfinite(x) AND x >= 0 FOR x IN [
          vol_regime_threshold, max_position, min_adv_dollars, vol_target,
          base_cost_bps, slip_bps, initial_capital, max_turnover
      ]])
),
features AS (SELECT * FROM {feature_store}, configs),
alphas AS (SELECT * FROM {configured_signals}),
targets AS (SELECT *, 0 AS ingest_seq FROM {configured_sizing})
SELECT * FROM {booked_accounts}
