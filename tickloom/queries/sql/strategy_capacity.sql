WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS row_no FROM {strategy_steps}
),
fills (variant, ticker, row_no, nav, weight, goal, turnover, trade_cost, strategy_ret_1d) AS (
    SELECT capital, ticker, 0::BIGINT, capital::DOUBLE, 0e0, 0e0, 0e0, 0e0, 0e0
    FROM days, unnest([100000, 10000000, 1000000000]::BIGINT[]) AS capitals (capital)
    WHERE row_no = 1
    UNION ALL
    SELECT variant, ticker, row_no, marked - paid, held + moved, wanted, abs(moved), paid,
           if(row_no = 1, 0, (marked - paid) / previous_nav - 1)
    FROM (
        SELECT f.variant, d.ticker, d.row_no, f.nav AS previous_nav, f.weight AS held,
               f.nav * (1 + held * ret_1d) AS marked,
               if(isodow(date) = 5, held + greatest(-0.25, least(0.25, target_weight_raw - held)),
                  f.goal) AS wanted,
               0.05 * dollar_volume / marked AS room,
               greatest(-room, least(room, wanted - held)) AS moved,
               marked * abs(moved) * exec_cost_bps / 10000 AS paid
        FROM fills AS f JOIN days AS d ON d.ticker = f.ticker AND d.row_no = f.row_no + 1
    )
),
ledger AS (
    SELECT *, nav / max(nav) OVER (PARTITION BY variant, ticker ORDER BY row_no) - 1 AS drawdown
    FROM fills WHERE row_no > 0
),
unfilled AS (
    SELECT variant, ticker, count(*) FILTER (abs(goal - weight) > 1e-9) AS unfilled_days
    FROM ledger GROUP BY ALL
)
SELECT ticker, variant AS initial_capital, unfilled_days, own.total_return, own.sharpe,
       own.max_drawdown, own.avg_turnover, own.total_cost,
       own.total_return - unlimited.total_return AS return_change
FROM {account_metrics} AS own
JOIN unfilled USING (variant, ticker)
JOIN {strategy_metrics} AS unlimited USING (ticker)
