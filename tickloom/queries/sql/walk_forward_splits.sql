WITH history AS (SELECT * FROM {bookable_rows})
SELECT * FROM {splits_of_history}
