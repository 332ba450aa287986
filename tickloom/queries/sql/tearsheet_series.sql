SELECT ingest_seq, ticker, date, nav, drawdown, position_weight,
       CASE WHEN row_no >= 63
            THEN sqrt(252) * avg(strategy_ret_1d) OVER recent
                 / (stddev_samp(strategy_ret_1d) OVER recent + 1e-12) END AS rolling_sharpe_63d
FROM {feed_accounts}
WINDOW recent AS (PARTITION BY ticker ORDER BY row_no ROWS 62 PRECEDING)
