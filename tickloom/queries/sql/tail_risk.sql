WITH tails AS (
    SELECT ticker, tail_percent, sorted[:(len(sorted) * tail_percent + 99) // 100] AS tail
    FROM (
        SELECT ticker, list_sort(list(strategy_ret_1d)) AS sorted, unnest([1, 5]) AS tail_percent
        FROM {feed_accounts}
        GROUP BY ticker
    )
)
SELECT ticker, tail_percent, len(tail) AS tail_rows,
       -tail[-1] AS value_at_risk, -list_avg(tail) AS expected_shortfall
FROM tails
