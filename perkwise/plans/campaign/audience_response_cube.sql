-- uses: rewarded_outcomes
SELECT grouping(channel, gender, age_band)::INT AS level, channel, gender, age_band, count(*) AS n_exposures,
    sum(label)::BIGINT AS completions, avg(label) AS completion_rate, sum(reward_paid)::BIGINT AS reward_paid
FROM rewarded_outcomes
LEFT JOIN (
    SELECT user_id, nullif(upper(trim(gender, ' ')), '') AS gender, (floor(age / 10) * 10)::INT AS age_band
    FROM members
) USING (user_id)
GROUP BY CUBE (channel, gender, age_band)
HAVING count(*) > 0
