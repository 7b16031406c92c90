SELECT id, reward / nullif(difficulty, 0) AS reward_ratio, difficulty - reward AS net_spend,
    CASE WHEN duration > 0 AND isfinite(duration) THEN difficulty / duration END AS spend_per_day,
    len(channels)::INT AS n_channels
FROM (SELECT DISTINCT * FROM offers)
