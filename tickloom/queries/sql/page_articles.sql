WITH responses AS (SELECT * FROM news_pages)
SELECT ticker, page_no, response_id, element_no,
       element ->> 'id' AS id,
       element ->> 'published_utc' AS published_utc,
       element ->> 'title' AS title,
       element ->> 'description' AS description,
       element ->> 'article_url' AS article_url
FROM {result_elements}
