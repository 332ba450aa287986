WITH bars AS (SELECT * FROM {bar_features}),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker),
days AS (
    SELECT ticker, date
    FROM spans
    JOIN (SELECT DISTINCT date FROM bars WHERE isodow(date) <= 5)
        ON date BETWEEN first_date AND last_date
)
SELECT days.ticker, days.date, bars.date AS bar_date, close, coalesce(vol_21d, 0) AS vol,
       bars.date < days.date AS is_filled
FROM days ASOF JOIN bars ON days.ticker = bars.ticker AND days.date >= bars.date
