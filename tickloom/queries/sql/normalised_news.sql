SELECT ingest_seq, ticker, instant::DATE AS date, instant AS published_utc,
       coalesce(title, '') AS title,
       nullif(description, '') AS description,
       coalesce(article_url, '') AS article_url,
       nullif(id, '') AS id
FROM (
    SELECT *, CASE WHEN regexp_full_match(
                  published_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
              ) THEN timezone('UTC', try_cast(published_utc AS TIMESTAMPTZ)) END AS instant
    FROM raw_news
)
