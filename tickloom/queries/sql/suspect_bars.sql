SELECT ticker, date, close,
       high < low AS inverted,
       coalesce(close > 2 * lag(close) OVER history OR 2 * close < lag(close) OVER history, false)
           AS jump,
       count(*) OVER recent = 5 AND min(close) OVER recent = max(close) OVER recent AS frozen,
       isodow(date) > 5 AS weekend
FROM {clean_market}
WINDOW history AS (PARTITION BY ticker ORDER BY date),
       recent AS (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
QUALIFY inverted OR jump OR frozen OR weekend
