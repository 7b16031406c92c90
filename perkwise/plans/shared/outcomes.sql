-- uses: usable_windows, running_totals
SELECT w.*, coalesce(t.spend, 0)::DECIMAL(22, 2) AS window_spend, t.peak, t.largest,
    t.completed_ts IS NOT NULL AS completed, t.completed_ts, t.completed_by,
    CASE WHEN t.completed_ts IS NOT NULL THEN w.reward ELSE 0 END AS reward_paid
FROM usable_windows w
LEFT JOIN (
    SELECT exposure_id, sum(amount) AS spend, max(total) AS peak, max(amount) AS largest,
        min(ts) FILTER (reached) AS completed_ts,
        first(purchase_id ORDER BY ts, purchase_id) FILTER (reached) AS completed_by
    FROM running_totals GROUP BY exposure_id
) t USING (exposure_id)
