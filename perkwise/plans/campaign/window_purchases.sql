-- uses: usable_windows, sales
SELECT w.exposure_id, p.purchase_id, p.user_id, p.ts, p.amount
FROM usable_windows w
JOIN sales p ON p.user_id = w.user_id AND p.ts >= w.start_ts AND p.ts < w.end_ts
