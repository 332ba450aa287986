WITH ledger AS (SELECT * FROM {sweep_accounts})
SELECT variant AS config_id, * EXCLUDE (variant, n_days) FROM {account_metrics}
