SELECT ticker, date,
       coalesce(last_value(vol_21d IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date), 0)
           AS volatility
FROM {returns_panel}
