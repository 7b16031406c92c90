-- Recomputes every outcome from scratch for every run.
-- uses: usable_windows, showings, sales
WITH runs AS (
    SELECT DISTINCT date_trunc('month', logged_ts)::DATE AS run_month
    FROM (SELECT logged_ts FROM exposures UNION ALL SELECT logged_ts FROM purchases)
), known AS (
    SELECT r.run_month, w.*
    FROM usable_windows w JOIN showings e USING (exposure_id)
    JOIN runs r ON e.logged_ts < r.run_month + INTERVAL 1 MONTH
), totals AS (
    SELECT w.run_month, w.exposure_id, w.reward, p.ts,
        sum(p.amount) OVER (PARTITION BY w.run_month, w.exposure_id ORDER BY p.ts, p.purchase_id) >= w.difficulty
            AND w.offer_type IS DISTINCT FROM 'informational' AS reached
    FROM known w
    LEFT JOIN sales p ON p.user_id = w.user_id AND p.ts >= w.start_ts AND p.ts < w.end_ts
        AND p.amount IS NOT NULL AND p.logged_ts < w.run_month + INTERVAL 1 MONTH
), states AS (
    SELECT run_month, exposure_id, reward, min(ts) FILTER (reached) AS completed_ts FROM totals GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER by_run = 1 AS is_new, lag(completed_ts) OVER by_run AS earlier_ts
    FROM states
    WINDOW by_run AS (PARTITION BY exposure_id ORDER BY run_month)
)
SELECT run_month, count(exposure_id) AS n_exposures, count(completed_ts) AS completions,
    coalesce(sum(reward) FILTER (completed_ts IS NOT NULL), 0)::BIGINT AS reward_paid,
    count(*) FILTER (is_new) AS n_inserted,
    count(*) FILTER (NOT is_new AND completed_ts IS DISTINCT FROM earlier_ts) AS n_revised
FROM runs LEFT JOIN compared USING (run_month)
GROUP BY run_month
