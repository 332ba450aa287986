WITH judged AS (
    SELECT news.*, timezone('UTC', loaded_at) AS loaded,
           row_number() OVER (PARTITION BY news.ticker, news.id ORDER BY ingest_seq) = 1 AS is_first,
           is_first AND date IS NOT NULL AS is_kept
    FROM {normalised_news} AS news JOIN raw_news USING (ingest_seq)
)
SELECT ticker, count(*) AS n_rows,
       count(*) FILTER (NOT is_first AND id IS NOT NULL) AS repeated,
       count(*) FILTER (NOT is_first AND id IS NULL) AS without_id,
       count(*) FILTER (is_first AND date IS NULL) AS unreadable_time,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND title = '') AS no_title,
       count(*) FILTER (is_kept AND description IS NULL) AS no_description,
       count(*) FILTER (is_kept AND loaded > published_utc + INTERVAL 24 HOUR) AS late
FROM judged
GROUP BY ticker
