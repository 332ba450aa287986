WITH first_load AS (SELECT * FROM raw_bars WHERE loaded_at < TIMESTAMPTZ '2023-12-01 00:00:00Z'),
earlier AS (WITH raw_bars AS (SELECT * FROM first_load) SELECT * FROM {returns_panel})
SELECT features.*, earlier.close IS NULL AS is_new
FROM {feature_store} AS features LEFT JOIN earlier USING (ticker, date)
