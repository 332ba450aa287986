-- Training and test results per split of each account in the table `history`.
WITH covered AS (SELECT * FROM history JOIN {splits_of_history} USING (ticker)),
training AS (
    SELECT variant, ticker, split_no, count(*) AS n_train, {sharpe_of_returns} AS train_sharpe
    FROM covered
    WHERE date BETWEEN train_start AND train_end
    GROUP BY variant, ticker, split_no
),
testing AS (
    SELECT variant, ticker, split_no, count(*) AS n_test, {sharpe_of_returns} AS test_sharpe,
           product(1 + strategy_ret_1d) - 1 AS test_return
    FROM covered
    WHERE date BETWEEN test_start AND test_end
    GROUP BY variant, ticker, split_no
)
SELECT * FROM training LEFT JOIN testing USING (variant, ticker, split_no)
