WITH RECURSIVE pool AS MATERIALIZED (SELECT vol_21d AS vol FROM {returns_panel} WHERE vol_21d > 1e-6),
fits (round_no, n_calm, n_volatile, calm_vol, volatile_vol, threshold, previous) AS (
    SELECT 0, 0::BIGINT, 0::BIGINT, 0e0, 0e0, 0.02e0, 1e0
    UNION ALL
    SELECT round_no + 1, calm, volatile, calm_mean, volatile_mean,
           coalesce(sqrt(calm_mean * volatile_mean), threshold), threshold
    FROM (
        SELECT round_no, threshold,
               count(*) FILTER (vol <= threshold) AS calm,
               count(*) FILTER (vol > threshold) AS volatile,
               geomean(if(vol <= threshold, vol, NULL)) AS calm_mean,
               geomean(if(vol > threshold, vol, NULL)) AS volatile_mean
        FROM fits LEFT JOIN pool ON true
        WHERE round_no < 30 AND abs(threshold - previous) >= 1e-5
        GROUP BY round_no, threshold
    )
)
SELECT * EXCLUDE (previous) FROM fits WHERE round_no > 0
