-- Market features of every clean bar, a ticker's first one included.
WITH returns AS (
    SELECT *,
           close / lag(close) OVER history - 1 AS ret_1d,
           ln(close) - ln(lag(close) OVER history) AS logret_1d,
           lead(close, 5) OVER history / close - 1 AS fwd_ret_5d,
           close * volume AS dollar_volume,
           row_number() OVER history AS bar_no
    FROM {clean_market}
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT * EXCLUDE (bar_no),
       if(bar_no >= 20, avg(volume) OVER (history ROWS 19 PRECEDING), NULL) AS adv_shares_20d,
       if(bar_no >= 20, avg(dollar_volume) OVER (history ROWS 19 PRECEDING), NULL) AS adv_dollars_20d,
       if(bar_no >= 22, stddev_samp(ret_1d) OVER (history ROWS 20 PRECEDING), NULL) AS vol_21d,
       (high - low) / (close + 1e-12) AS hl_range
FROM returns
WINDOW history AS (PARTITION BY ticker ORDER BY date)
