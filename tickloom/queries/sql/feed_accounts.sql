WITH targets AS (SELECT * FROM {bookable_rows}, {default_config})
SELECT * FROM {booked_accounts}
