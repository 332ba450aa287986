-- This holds while no month has more rows than one file may.
SELECT ingest_seq, raw.ticker, raw.id, raw.published_utc, raw.title, raw.description,
       raw.article_url, publisher, loaded_at,
       coalesce(left(dated.date::VARCHAR, 7), 'undated') AS month, 1::BIGINT AS month_files
FROM raw_news AS raw JOIN {normalised_news} AS dated USING (ingest_seq)
