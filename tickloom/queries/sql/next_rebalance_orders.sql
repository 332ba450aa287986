SELECT ticker, date AS as_of, date + (7 - (isodow(date) + 2) % 7)::INT AS next_rebalance,
       nav, position_weight, target_weight_raw,
       greatest(-0.25e0, least(0.25e0, target_weight_raw - position_weight)) AS weight_change,
       weight_change * nav AS order_notional,
       abs(order_notional) * exec_cost_bps / 10000 AS expected_cost,
       date < max(date) OVER () AS is_stale
FROM {strategy_ledger}
QUALIFY date = max(date) OVER (PARTITION BY ticker)
