-- uses: outcomes
SELECT exposure_id, window_spend, completed, completed_ts, reward_paid FROM outcomes
