-- uses: rewarded_outcomes
WITH per_channel AS (
    SELECT channel, count(*) AS n_channel, sum(label) AS ones
    FROM rewarded_outcomes WHERE channel IS NOT NULL GROUP BY channel
), cells AS (
    SELECT channel, n_channel, unnest([0, 1]) AS label, unnest([n_channel - ones, ones]) AS observed FROM per_channel
), compared AS (
    SELECT *, n_channel * sum(observed) OVER (PARTITION BY label) / sum(observed) OVER () AS expected FROM cells
)
SELECT coalesce(sum(observed), 0)::BIGINT AS n, sum((observed - expected) ^ 2 / expected) AS statistic,
    CASE WHEN count(*) > 0 THEN (count(DISTINCT channel) - 1) * (count(DISTINCT label) - 1) END AS dof
FROM compared
WHERE expected > 0
