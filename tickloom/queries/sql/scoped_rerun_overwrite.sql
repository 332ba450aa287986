WITH scoped_bars AS (SELECT * FROM {scope_filter}),
kept AS (SELECT *, false AS rerun FROM {returns_panel})
SELECT * FROM (
    WITH raw_bars AS (SELECT * FROM scoped_bars)
    SELECT * FROM kept WHERE ticker NOT IN (SELECT ticker FROM {clean_market})
    UNION ALL
    SELECT *, true FROM {returns_panel}
)
