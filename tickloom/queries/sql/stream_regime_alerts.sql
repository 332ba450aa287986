WITH advancing AS (
    SELECT * FROM raw_bars
    QUALIFY coalesce(date > max(date) OVER (
        PARTITION BY ticker ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
accepted AS (WITH raw_bars AS (SELECT * FROM advancing) SELECT * FROM {bar_features})
SELECT ticker, date, if(vol_21d > 0.02, 'risk_off', 'risk_on') AS regime, vol_21d
FROM accepted
QUALIFY regime <> lag(regime) OVER (PARTITION BY ticker ORDER BY date)
