-- Every raw bar with its first fault, if any, and the arrival of its day's first copy.
SELECT *,
       min(ingest_seq) OVER (PARTITION BY ticker, date) AS first_seq,
       CASE WHEN coalesce(isnan(open + high + low + close + volume), true) THEN 'missing_field'
            WHEN close <= 0 THEN 'bad_close'
            WHEN volume < 0 THEN 'negative_volume' END AS fault
FROM raw_bars
