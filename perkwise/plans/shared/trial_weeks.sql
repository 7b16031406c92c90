SELECT offer_id, user_id, holdout,
    (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM trial_purchases) p
     WHERE p.user_id = a.user_id AND ts >= start_ts AND ts < start_ts + INTERVAL 7 DAY)::DOUBLE AS y,
    (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM purchases) p
     WHERE p.user_id = a.user_id)::DOUBLE AS x
FROM (SELECT DISTINCT * FROM trial_assignments WHERE COLUMNS(*) IS NOT NULL) a
