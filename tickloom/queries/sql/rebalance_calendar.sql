SELECT ticker, freq, date,
       (row_number() OVER (PARTITION BY ticker, freq ORDER BY date))::INT AS rebalance_no
FROM (SELECT ticker, date, unnest({scheduled_frequencies}) AS freq FROM {returns_panel})
WHERE freq IS NOT NULL
