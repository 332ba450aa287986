WITH compared AS (
    SELECT *, lag(close) OVER w AS last_close, lag(volume) OVER w AS last_volume,
           round(greatest(close, last_close) / least(close, last_close), 9) AS jump
    FROM {clean_market}
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
ratios AS (
    SELECT *, CASE WHEN jump >= 1.8 AND close < last_close AND volume > last_volume
                   THEN floor(jump + 0.5)
                   WHEN jump >= 1.8 AND close > last_close AND volume < last_volume
                   THEN 1 / floor(jump + 0.5)
                   ELSE 1 END AS split_ratio
    FROM compared
),
factors AS (
    SELECT *, coalesce(product(split_ratio) OVER (
                  PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
              ), 1) AS adjustment
    FROM ratios
)
SELECT ticker, date, open / adjustment AS open, high / adjustment AS high, low / adjustment AS low,
       close / adjustment AS close, volume * adjustment AS volume, split_ratio, adjustment
FROM factors
