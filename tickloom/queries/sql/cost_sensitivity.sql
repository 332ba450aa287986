WITH scenarios AS (
    SELECT cost_percent, unnest([10, 25, 100]) AS cap_percent
    FROM (SELECT unnest([0, 100, 200, 400]) AS cost_percent)
),
targets AS (
    SELECT * REPLACE (exec_cost_bps * cost_percent / 100 AS exec_cost_bps),
           [cost_percent, cap_percent] AS variant,
           'W-FRI' AS rebalance_freq, 1e5 AS initial_capital, cap_percent / 100 AS max_turnover
    FROM {bookable_rows}, scenarios
),
ledger AS (SELECT * FROM {booked_accounts})
SELECT ticker, variant[1] AS cost_percent, variant[2] AS cap_percent,
       total_return, sharpe, avg_turnover, total_cost, final_nav
FROM {account_metrics}
