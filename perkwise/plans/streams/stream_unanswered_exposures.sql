-- uses: outcomes
SELECT exposure_id, user_id, offer_id, end_ts
FROM outcomes
WHERE end_ts <= (SELECT max(ts) FROM purchases) AND (largest > 0) IS NOT TRUE
