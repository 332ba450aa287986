WITH responses AS (SELECT * FROM bar_responses),
numbers AS (
    SELECT *, [
        CASE WHEN json_type(element, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(element, key)::DOUBLE END
        FOR key IN ['$.t', '$.o', '$.h', '$.l', '$.c', '$.v']
    ] AS n
    FROM {result_elements}
)
SELECT response_id, element_no, ticker, epoch_ms(n[1]::BIGINT)::DATE AS date,
       n[2] AS open, n[3] AS high, n[4] AS low, n[5] AS close, n[6] AS volume
FROM numbers
