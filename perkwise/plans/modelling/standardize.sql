-- uses: member_features
WITH cells AS (
    UNPIVOT member_features ON age, income, spend INTO NAME name VALUE x
), scales AS (
    SELECT name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) = max(x) AS constant
    FROM cells WHERE split = 'train' GROUP BY name
), scores AS (
    SELECT user_id, name, CASE WHEN constant THEN 0 ELSE (x - mean) / deviation END AS z
    FROM cells JOIN scales USING (name)
)
SELECT user_id, split, max(z) FILTER (name = 'age') AS age_z, max(z) FILTER (name = 'income') AS income_z,
    max(z) FILTER (name = 'spend') AS spend_z
FROM member_features LEFT JOIN scores USING (user_id)
GROUP BY user_id, split
