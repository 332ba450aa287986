SELECT *
FROM target_feed
WHERE ticker IN (SELECT ticker FROM {sanity_checks} WHERE passed)
  AND isfinite(ret_1d) AND isfinite(target_weight_raw) AND isfinite(exec_cost_bps)
