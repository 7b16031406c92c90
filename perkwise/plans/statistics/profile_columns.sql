WITH cells AS (
    SELECT 'purchases.amount' AS column_name, amount::DOUBLE AS raw FROM purchases
    UNION ALL SELECT 'members.age', age FROM members
    UNION ALL SELECT 'members.income', income FROM members
    UNION ALL SELECT 'offers.reward', reward FROM offers
    UNION ALL SELECT 'offers.difficulty', difficulty FROM offers
    UNION ALL SELECT 'offers.duration', duration FROM offers
)
SELECT column_name, count(x) AS n_values, count(cell) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
    avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (VALUES ('purchases.amount'), ('members.age'), ('members.income'),
    ('offers.reward'), ('offers.difficulty'), ('offers.duration')) names(column_name)
LEFT JOIN (SELECT column_name, 1 AS cell, CASE WHEN isfinite(raw) THEN raw END AS x FROM cells) USING (column_name)
GROUP BY column_name
