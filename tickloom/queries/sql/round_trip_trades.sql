WITH days AS MATERIALIZED (
    SELECT ticker, date, trade_cost / nullif(turnover, 0) AS unit_cost,
           position_weight - lag(position_weight, 1, 0) OVER w AS change,
           ret_1d * lag(nav) OVER w AS unit_gain
    FROM {strategy_accounts}
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
trades AS (
    SELECT *, sum(abs(change)) OVER (PARTITION BY ticker, change > 0 ORDER BY date, is_open) AS upto
    FROM (
        SELECT ticker, date, change, unit_cost, false AS is_open FROM days WHERE change <> 0
        UNION ALL
        -- At the end, a free sale of more than anyone holds takes what is left.
        SELECT ticker, max(date), -2, 0, true FROM days GROUP BY ticker
    )
),
parts AS (
    SELECT ticker, buy.date AS entry_date, sell.date AS exit_date, sell.is_open,
           least(buy.upto, sell.upto) - greatest(buy.upto - buy.change, sell.upto + sell.change)
               AS weight,
           buy.unit_cost + sell.unit_cost AS unit_cost
    FROM trades AS buy JOIN trades AS sell USING (ticker)
    WHERE buy.change > 0 AND sell.change < 0 AND weight > 1e-9
)
SELECT ticker, entry_date, exit_date, is_open, weight,
       (exit_date - entry_date)::INT AS holding_days,
       weight * (
           SELECT coalesce(sum(unit_gain), 0) FROM days
           WHERE days.ticker = parts.ticker AND date > entry_date AND date <= exit_date
       ) AS gross_pnl,
       weight * unit_cost AS cost
FROM parts
