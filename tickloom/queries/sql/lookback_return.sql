SELECT ticker, date, close / lag(close, 20) OVER (PARTITION BY ticker ORDER BY date) - 1 AS return_20
FROM {clean_market}
