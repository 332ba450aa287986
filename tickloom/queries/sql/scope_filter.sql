SELECT ingest_seq, ticker, date, open, high, low, close, volume
FROM raw_bars JOIN run_scopes USING (ticker)
WHERE date BETWEEN start_date AND end_date
