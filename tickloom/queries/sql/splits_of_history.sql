-- The walk-forward splits of each ticker in the table `history`.
WITH RECURSIVE candidates (ticker, split_no, train_start, train_end, last_date) AS (
    SELECT ticker, 1, min(date), (min(date) + INTERVAL 2 YEAR)::DATE, max(date)
    FROM history
    GROUP BY ticker
    UNION ALL
    SELECT ticker, split_no + 1, train_start, (train_end + INTERVAL 1 MONTH)::DATE, last_date
    FROM candidates
    WHERE train_end < last_date
)
SELECT ticker, split_no, train_start, train_end,
       train_end + 1 AS test_start, (test_start + INTERVAL 3 MONTH)::DATE AS test_end
FROM candidates
WHERE test_end <= last_date
