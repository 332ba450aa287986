SELECT ticker, min(date) AS gap_start, max(date) AS gap_end,
       count(*) AS missing_days, count(sent) AS rejected_days
FROM {forward_fill_panel}
LEFT JOIN (SELECT DISTINCT ticker, date, true AS sent FROM raw_bars) USING (ticker, date)
WHERE is_filled
GROUP BY ticker, bar_date
