SELECT ingest_seq, ticker, date, first_seq,
       if(ingest_seq > first_seq, 'duplicate', fault) AS reason,
       ingest_seq = first_seq AND bool_or(fault IS NULL) OVER (PARTITION BY ticker, date) AS recoverable
FROM {judged_bars}
QUALIFY reason IS NOT NULL
