SELECT ticker, date, open, high, low, close, volume
FROM {judged_bars}
WHERE ingest_seq = first_seq AND fault IS NULL
