SELECT ingest_seq, nullif(COLUMNS(* EXCLUDE (ingest_seq, publisher, loaded_at)), '') FROM raw_news
