-- uses: outcomes
SELECT offer_type, count(*) AS n_exposures, count(completed_ts) AS completions,
    avg(completed::INT) AS completion_rate, sum(reward_paid)::BIGINT AS reward_paid
FROM outcomes
GROUP BY offer_type
