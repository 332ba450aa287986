SELECT ticker, date, open, high, low, close, volume,
       if(loaded_at < TIMESTAMPTZ '2023-07-01 00:00:00Z', 1, 2) AS load_no
FROM {judged_bars}
WHERE ingest_seq = first_seq AND fault IS NULL
