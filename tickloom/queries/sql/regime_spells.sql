WITH labelled AS (
    SELECT *, regime IS DISTINCT FROM lag(regime) OVER (PARTITION BY ticker ORDER BY date) AS starts
    FROM {returns_panel} JOIN {volatility_regime} USING (ticker, date)
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY date))::INT AS spell_no
    FROM labelled
)
SELECT ticker, spell_no, regime, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
       product(1 + ret_1d) - 1 AS spell_return, max(vol_21d) AS peak_vol
FROM numbered
GROUP BY ticker, spell_no, regime
