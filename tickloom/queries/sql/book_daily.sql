WITH closes AS (
    SELECT ticker, date, arg_max(nav, row_no) AS nav, sum(trade_cost) AS cost
    FROM {feed_accounts}
    GROUP BY ticker, date
),
open_accounts AS (
    SELECT ticker, date, opened
    FROM (SELECT ticker, min(date) AS opened FROM closes GROUP BY ticker)
    JOIN (SELECT DISTINCT date FROM closes) ON date >= opened
),
valued AS (
    SELECT a.date, opened, nav, if(closes.date = a.date, cost, 0) AS paid,
           nav - lag(nav, 1, 1e5) OVER (PARTITION BY a.ticker ORDER BY a.date) AS gain
    FROM open_accounts AS a ASOF JOIN closes ON a.ticker = closes.ticker AND a.date >= closes.date
)
SELECT date, count(*) AS n_accounts, count(*) FILTER (date = opened) AS n_opened,
       sum(nav) AS total_nav, sum(gain) AS pnl, pnl / nullif(total_nav - pnl, 0) AS book_return,
       sum(paid) AS total_cost
FROM valued
GROUP BY date
