WITH logged AS (
    SELECT 'exposures' AS source, exposure_id AS id, user_id, start_ts AS ts, logged_ts,
        CASE WHEN offer_id IS NULL THEN 'no_offer' END AS gap, NULL AS amount, count(*) AS n_rows
    FROM exposures GROUP BY ALL
    UNION ALL
    SELECT 'purchases', purchase_id, user_id, ts, logged_ts,
        CASE WHEN amount IS NULL THEN 'no_amount' END, amount, count(*)
    FROM purchases GROUP BY ALL
)
SELECT source, logged_ts::DATE AS logged_day,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN ts IS NULL THEN 'no_time' WHEN gap IS NOT NULL THEN gap
        WHEN logged_ts > ts + INTERVAL 24 HOUR THEN 'late' ELSE 'on_time' END AS status,
    count(*) AS n_events, sum(n_rows - 1)::BIGINT AS n_copies, sum(amount)::DECIMAL(22, 2) AS amount
FROM logged
GROUP BY ALL
