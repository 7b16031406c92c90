-- Every amount in every window, with the window's total up to it.
-- uses: usable_windows, sales
SELECT w.exposure_id, p.purchase_id, p.ts, p.amount,
    sum(p.amount) OVER (PARTITION BY w.exposure_id ORDER BY p.ts, p.purchase_id) AS total,
    total >= w.difficulty AND w.offer_type IS DISTINCT FROM 'informational' AS reached
FROM usable_windows w
JOIN sales p ON p.user_id = w.user_id AND p.ts >= w.start_ts AND p.ts < w.end_ts
WHERE p.amount IS NOT NULL
