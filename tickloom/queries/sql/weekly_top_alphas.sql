WITH picks AS (
    SELECT date,
           (row_number() OVER (PARTITION BY date ORDER BY round(alpha_combined, 9) DESC, ticker))::INT
               AS alpha_rank,
           ticker, regime, alpha_combined, target_weight_raw
    FROM {portfolio_targets}
    WHERE isodow(date) = 5 AND liquidity_ok = 1 AND alpha_combined IS NOT NULL
    QUALIFY alpha_rank <= 10
)
SELECT picks.*, earlier.date IS NULL AS is_new
FROM picks LEFT JOIN picks AS earlier ON earlier.ticker = picks.ticker AND earlier.date = picks.date - 7
