WITH days AS MATERIALIZED (
    SELECT ticker, row_no - 2 AS i, count(*) OVER (PARTITION BY ticker) - 1 AS n, ret_1d,
           lag(position_weight) OVER (PARTITION BY ticker ORDER BY date) AS held
    FROM {strategy_accounts}
    QUALIFY i >= 0 AND n >= 60
),
rotations AS (
    SELECT ticker, n, k, {sharpe_of_returns} AS sharpe
    FROM (
        SELECT ticker, n, (w.i - r.i + n) % n AS k, w.held * r.ret_1d AS strategy_ret_1d
        FROM days AS r JOIN days AS w USING (ticker, n)
    )
    GROUP BY ticker, n, k
),
tests AS (
    SELECT ticker, n AS n_days, actual.sharpe AS gross_sharpe, avg(other.sharpe) AS luck_sharpe,
           count(*) FILTER (other.sharpe >= actual.sharpe - 1e-9) / n AS p_value
    FROM rotations AS actual JOIN rotations AS other USING (ticker, n)
    WHERE actual.k = 0
    GROUP BY ticker, n, actual.sharpe
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(*) OVER () AS m FROM tests
)
SELECT * EXCLUDE (place, m), min(p_value * m / place) OVER (ORDER BY place DESC) AS q_value
FROM placed
