-- uses: outcomes_with_history
WITH ranked AS (
    SELECT score, label,
        (1 + 10 * (row_number() OVER (ORDER BY score DESC, exposure_id) - 1) // count(*) OVER ())::INT AS decile
    FROM outcomes_with_history
), deciles AS (
    SELECT decile, count(*) AS n_exposures, min(score) AS min_score, sum(label)::BIGINT AS completions
    FROM ranked GROUP BY decile
)
SELECT *, completions / n_exposures / nullif(sum(completions) OVER () / sum(n_exposures) OVER (), 0) AS lift,
    sum(completions) OVER (ORDER BY decile) / nullif(sum(completions) OVER (), 0) AS captured_share
FROM deciles
