-- The table `targets` booked row by row, one account per variant and ticker.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY variant, ticker ORDER BY date, ingest_seq) AS row_no,
           if(list_contains({scheduled_frequencies}, rebalance_freq), max_turnover, 0) AS allowed
    FROM targets
),
steps (variant, ticker, row_no, nav, position_weight, turnover, trade_cost, strategy_ret_1d) AS (
    SELECT DISTINCT variant, ticker, 0::BIGINT, initial_capital, 0e0, 0e0, 0e0, 0e0 FROM numbered
    UNION ALL
    SELECT variant, ticker, row_no, marked - paid, held + moved, abs(moved), paid,
           if(row_no = 1 OR previous_nav = 0, 0, (marked - paid) / previous_nav - 1)
    FROM (
        SELECT n.variant, n.ticker, n.row_no, s.nav AS previous_nav, s.position_weight AS held,
               s.nav * (1 + held * ret_1d) AS marked,
               greatest(-allowed, least(allowed, target_weight_raw - held)) AS moved,
               marked * abs(moved) * exec_cost_bps / 10000 AS paid
        FROM steps AS s
        JOIN numbered AS n ON n.variant = s.variant AND n.ticker = s.ticker AND n.row_no = s.row_no + 1
    )
)
SELECT *,
       nav / nullif(max(nav) OVER (PARTITION BY variant, ticker ORDER BY row_no), 0) - 1 AS drawdown
FROM numbered JOIN steps USING (variant, ticker, row_no)
