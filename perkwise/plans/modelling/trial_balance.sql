-- uses: trial_weeks
SELECT offer_id, n_offered + n_held_out AS n_assignments, n_held_out / n_assignments AS holdout_share,
    (holdout_share - 0.4) / sqrt(0.4 * 0.6 / n_assignments) AS share_z,
    gap / nullif(sqrt(variances / 2), 0) AS earlier_spend_gap
FROM (
    SELECT offer_id, count(*) FILTER (NOT holdout) AS n_offered, count(*) FILTER (holdout) AS n_held_out,
        avg(size) FILTER (NOT holdout) - avg(size) FILTER (holdout) AS gap,
        var_pop(size) FILTER (NOT holdout) + var_pop(size) FILTER (holdout) AS variances
    FROM (SELECT *, ln(1 + greatest(x, 0)) AS size FROM trial_weeks)
    GROUP BY offer_id
)
