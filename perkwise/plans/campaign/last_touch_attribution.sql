-- uses: usable_windows, sales
SELECT p.purchase_id, p.amount, count(w.exposure_id) OVER (PARTITION BY p.purchase_id) AS open_windows,
    w.exposure_id, w.offer_id
FROM sales p
LEFT JOIN usable_windows w ON p.user_id = w.user_id AND p.ts >= w.start_ts AND p.ts < w.end_ts
QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY w.start_ts DESC, w.exposure_id DESC) = 1
