-- uses: rewarded_outcomes
WITH rates AS (
    SELECT offer_id, count(*) AS n, sum(label)::BIGINT AS completions, sum(reward_paid)::BIGINT AS reward_paid,
        avg(label) AS p, 1.96::DOUBLE AS z
    FROM rewarded_outcomes GROUP BY offer_id
), bounds AS (
    SELECT offer_id, n AS n_exposures, completions, reward_paid,
        CASE WHEN completions = 0 THEN 0
            ELSE (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        END AS lower_bound
    FROM rates
)
SELECT *, row_number() OVER (ORDER BY round(lower_bound, 9) DESC, offer_id) AS place FROM bounds
