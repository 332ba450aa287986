WITH targets AS (
    SELECT *
    FROM target_feed, {default_config}
    WHERE date IS NOT NULL AND isfinite(ret_1d) AND isfinite(target_weight_raw)
      AND isfinite(exec_cost_bps) AND exec_cost_bps >= 0 AND NOT coalesce(close <= 0, false)
    QUALIFY coalesce(date > max(date) OVER (
        PARTITION BY ticker ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT ticker, date, nav, position_weight, turnover, trade_cost, strategy_ret_1d FROM {booked_accounts}
