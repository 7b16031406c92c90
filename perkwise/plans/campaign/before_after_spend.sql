-- uses: usable_windows, sales
WITH spans AS (
    SELECT w.exposure_id, w.offer_type,
        coalesce(sum(p.amount) FILTER (p.ts < w.start_ts), 0) AS earlier,
        coalesce(sum(p.amount) FILTER (p.ts >= w.start_ts), 0) AS during,
        (during - earlier)::DOUBLE AS change
    FROM usable_windows w
    LEFT JOIN sales p ON p.user_id = w.user_id AND p.ts >= w.start_ts - (w.end_ts - w.start_ts) AND p.ts < w.end_ts
    GROUP BY w.exposure_id, w.offer_type
)
SELECT offer_type, count(*) AS n_exposures, avg(earlier) AS mean_before, avg(during) AS mean_during,
    avg(change) AS mean_change,
    CASE WHEN min(change) < max(change) THEN avg(change) / stddev_samp(change) * sqrt(count(*)) END AS t_statistic
FROM spans
GROUP BY offer_type
