WITH ledger AS (SELECT * FROM {strategy_accounts})
SELECT * EXCLUDE (variant) FROM {account_metrics}
