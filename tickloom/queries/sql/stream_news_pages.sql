WITH raw_news AS (
    SELECT *, row_number() OVER (ORDER BY response_id, element_no) AS ingest_seq FROM {page_articles}
)
SELECT response_id, element_no, news.* EXCLUDE (ingest_seq)
FROM {clean_news} AS news JOIN raw_news USING (ingest_seq)
