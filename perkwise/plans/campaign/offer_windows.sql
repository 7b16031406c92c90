-- uses: usable_windows
SELECT exposure_id, user_id, offer_id, offer_type, reward, difficulty, duration, start_ts,
    CASE WHEN year(end_ts) <= 9999 THEN end_ts END AS end_ts
FROM usable_windows
