WITH accounts AS MATERIALIZED (SELECT * FROM {strategy_ledger}),
days AS (SELECT DISTINCT date FROM accounts),
listings AS (
    SELECT ticker, date, date <= delisted AS listed
    FROM (SELECT ticker, min(date) AS opened, max(date) AS delisted FROM accounts GROUP BY ticker)
    JOIN days ON date >= opened
    WHERE isodow(date) = 5
),
shares AS (
    SELECT l.ticker, l.date, exec_cost_bps, if(listed, position_weight, 0) AS wanted,
           wanted / greatest(sum(wanted) OVER (PARTITION BY l.date), 1) AS held
    FROM listings AS l ASOF JOIN accounts AS a ON l.ticker = a.ticker AND l.date >= a.date
),
trades AS (
    SELECT date, count(*) FILTER (held > 1e-12) AS holdings, sum(held) AS gross,
           sum(moved) AS traded, sum(moved * exec_cost_bps / 10000) AS rate
    FROM (SELECT *, abs(held - lag(held, 1, 0) OVER (PARTITION BY ticker ORDER BY date)) AS moved FROM shares)
    GROUP BY date
),
earnings AS (
    SELECT a.date, sum(held * ret_1d) AS earned
    FROM accounts AS a ASOF JOIN shares AS s ON a.ticker = s.ticker AND a.date > s.date
    GROUP BY a.date
),
moves AS (
    SELECT d.date, coalesce(holdings, 0) AS n_holdings, coalesce(gross, 0) AS gross_weight,
           if(t.date = d.date, traded, 0) AS turnover, if(t.date = d.date, rate, 0) AS fee,
           1 + coalesce(earned, 0) AS growth
    FROM days AS d ASOF LEFT JOIN trades AS t ON d.date >= t.date LEFT JOIN earnings AS e ON e.date = d.date
)
SELECT date, n_holdings, gross_weight, nav, turnover,
       lag(nav, 1, 1e5) OVER (ORDER BY date) * growth * fee AS trade_cost,
       coalesce(nav / nullif(lag(nav) OVER (ORDER BY date), 0) - 1, 0) AS strategy_ret_1d
FROM (SELECT *, 1e5 * product(growth * (1 - fee)) OVER (ORDER BY date) AS nav FROM moves)
