-- uses: outcomes
WITH times AS (
    SELECT offer_type, completed,
        coalesce(completed_ts, least(end_ts, (SELECT max(ts) FROM purchases))) AS until_ts, start_ts
    FROM outcomes
), hourly AS (
    SELECT offer_type,
        greatest(ceil(date_diff('microsecond', start_ts, until_ts) / 3600e6), 0)::BIGINT AS elapsed_hours,
        count(*) AS leaving, count(*) FILTER (completed) AS completions
    FROM times GROUP BY ALL
), risk AS (
    SELECT *, (sum(leaving) OVER (PARTITION BY offer_type ORDER BY elapsed_hours DESC))::BIGINT AS at_risk
    FROM hourly
)
SELECT offer_type, elapsed_hours, at_risk, completions,
    1 - product(1 - completions / at_risk) OVER (PARTITION BY offer_type ORDER BY elapsed_hours) AS completed_share
FROM risk
WHERE completions > 0
