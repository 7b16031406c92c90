-- uses: outcomes_with_history
SELECT *, windfall_paid / nullif(reward_paid, 0) AS windfall_share
FROM (
    SELECT offer_id, count(completed_ts) AS completions, sum(label * reward)::BIGINT AS reward_paid,
        sum(label * reward * (observed > 0 AND prior_spend::DOUBLE * duration >= difficulty * observed)::INT)::BIGINT
            AS windfall_paid
    FROM (
        SELECT *, least(30, (epoch_us(start_ts) - (SELECT epoch_us(min(ts)) FROM purchases)) / 86400e6) AS observed
        FROM outcomes_with_history
    )
    GROUP BY offer_id
)
