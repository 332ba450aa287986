-- An expression: the list of rebalance frequencies whose schedule has the column `date`.
[
    'D',
    if(isodow(date) <= 5, 'B', NULL),
    'W-' || upper(strftime(date, '%a')),
    if(day(date) = 1, 'MS', NULL),
    if(date = last_day(date), 'ME', NULL)
]
