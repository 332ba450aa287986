WITH ledger AS (SELECT * FROM {feed_accounts})
SELECT * EXCLUDE (variant) FROM {account_metrics}
