WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY date ORDER BY round(alpha_combined, 9), ticker) AS place,
           count(*) OVER (PARTITION BY date) AS places,
           avg(fwd_ret_5d) OVER (PARTITION BY date) AS day_mean
    FROM {alpha_signals}
    WHERE isodow(date) = 5 AND alpha_combined IS NOT NULL AND fwd_ret_5d IS NOT NULL
)
SELECT date, (5 * (place - 1) // places + 1)::INT AS quintile, count(*) AS n_tickers,
       avg(alpha_combined) AS mean_alpha, avg(fwd_ret_5d) AS mean_fwd_ret,
       avg(fwd_ret_5d - day_mean) AS excess_ret
FROM placed
GROUP BY date, quintile
