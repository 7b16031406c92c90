-- uses: usable_windows, sales
WITH flagged AS (
    SELECT *, (start_ts <= max(end_ts) OVER (
        PARTITION BY user_id ORDER BY start_ts, exposure_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE AS opens
    FROM usable_windows
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY start_ts, exposure_id) AS period FROM flagged
), periods AS (
    SELECT user_id, min(start_ts) AS period_start, max(end_ts) AS end_ts, count(*) AS n_exposures
    FROM numbered GROUP BY user_id, period
)
SELECT w.user_id, w.period_start, CASE WHEN year(w.end_ts) <= 9999 THEN w.end_ts END AS period_end,
    w.n_exposures, count(p.amount) AS n_purchases, coalesce(sum(p.amount), 0)::DECIMAL(22, 2) AS spend
FROM periods w
LEFT JOIN sales p ON p.user_id = w.user_id AND p.ts >= w.period_start AND p.ts < w.end_ts
GROUP BY ALL
