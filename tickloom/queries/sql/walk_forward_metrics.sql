WITH history AS (SELECT * FROM {feed_accounts})
SELECT ticker, split_no, n_train, coalesce(n_test, 0) AS n_test, train_sharpe, test_sharpe, test_return
FROM {split_performance}
