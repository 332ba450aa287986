WITH history AS (SELECT variant, ticker, date, strategy_ret_1d FROM {sweep_accounts}),
best AS (
    SELECT * FROM {split_performance}
    QUALIFY train_sharpe >= max(train_sharpe) OVER (PARTITION BY ticker, split_no) - 1e-9
)
SELECT ticker, split_no, variant AS config_id, train_sharpe, test_sharpe
FROM best
QUALIFY row_number() OVER (PARTITION BY ticker, split_no ORDER BY variant) = 1
