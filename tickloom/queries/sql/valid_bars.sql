SELECT ingest_seq, ticker, date, open, high, low, close, volume
FROM {judged_bars}
WHERE fault IS NULL
