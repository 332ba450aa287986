WITH raw_bars AS (
    SELECT *, row_number() OVER (ORDER BY response_id, element_no) AS ingest_seq
    FROM {ingest_bars}
    WHERE date IS NOT NULL
)
SELECT * FROM {clean_market}
