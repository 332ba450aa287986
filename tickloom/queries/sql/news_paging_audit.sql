WITH fetches AS (
    SELECT DISTINCT response_id, ticker, page_no,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable,
           CASE WHEN readable THEN coalesce((body ->> 'next_url') <> '', false) END AS has_next
    FROM news_pages
)
SELECT ticker, count(*) AS n_responses,
       count(*) FILTER (NOT readable) AS unreadable,
       max(page_no) FILTER (readable) AS last_page,
       greatest(last_page, 0) - count(DISTINCT page_no) FILTER (readable AND page_no >= 1)
           AS missing_pages,
       coalesce(arg_max(has_next, (page_no, response_id)) FILTER (readable), false) AS broke_off,
       last_page IS NOT NULL AND missing_pages = 0 AND NOT broke_off AS complete
FROM fetches
GROUP BY ticker
