-- uses: outcomes
SELECT exposure_id, user_id, completed_by AS purchase_id, completed_ts, reward_paid FROM outcomes WHERE completed
