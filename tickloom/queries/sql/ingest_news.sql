SELECT ticker,
       row_number() OVER (PARTITION BY ticker ORDER BY page_no, response_id, element_no) AS ingest_seq,
       id, published_utc, title, description, article_url
FROM {page_articles}
