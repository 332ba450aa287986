WITH panel AS (SELECT ticker, date FROM {returns_panel}),
days AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS friday
    FROM panel
    GROUP BY ticker
),
fridays AS (
    SELECT days.ticker, friday, date
    FROM days LEFT JOIN panel ON panel.ticker = days.ticker AND date = friday
    WHERE isodow(friday) = 5
)
SELECT ticker, friday, friday NOT IN (SELECT date FROM panel) AS market_closed,
       max(date) OVER (PARTITION BY ticker ORDER BY friday) AS previous_rebalance,
       min(date) OVER (PARTITION BY ticker ORDER BY friday DESC) AS next_rebalance
FROM fridays
QUALIFY date IS NULL
