WITH targets AS (SELECT *, 0 AS ingest_seq FROM {strategy_steps})
SELECT * FROM {booked_accounts}
