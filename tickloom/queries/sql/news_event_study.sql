WITH days AS (
    SELECT ticker, sent_sum, ret_1d,
           ret_1d - avg(ret_1d) OVER (PARTITION BY date) AS excess,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS row_no
    FROM {feature_store}
),
events AS (
    SELECT ticker, row_no, if(sent_sum > 0, 'positive', 'negative') AS tone,
           unnest(generate_series(-5, 10))::INT AS row_offset
    FROM days
    WHERE abs(sent_sum) >= 2
)
SELECT tone, row_offset, count(*) AS n_events, avg(ret_1d) AS mean_return, avg(excess) AS mean_excess
FROM events JOIN days ON days.ticker = events.ticker AND days.row_no = events.row_no + row_offset
GROUP BY tone, row_offset
