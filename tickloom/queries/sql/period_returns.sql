SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS n_rows,
       product(1 + strategy_ret_1d) - 1 AS period_return,
       sum(turnover) AS total_turnover, sum(trade_cost) AS total_cost, arg_max(nav, row_no) AS end_nav
FROM (SELECT *, unnest(['month', 'year']) AS grain FROM {feed_accounts})
GROUP BY ticker, grain, period_start
