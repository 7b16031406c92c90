-- uses: sales
WITH flagged AS (
    SELECT *,
        (ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts, purchase_id) + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM sales
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, purchase_id) AS visit FROM flagged
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_purchases,
    sum(amount)::DECIMAL(22, 2) AS spend
FROM numbered
GROUP BY user_id, visit
