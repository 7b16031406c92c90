-- uses: sales
WITH trade AS (
    SELECT date_trunc('month', ts)::DATE AS month, amount FROM sales WHERE ts IS NOT NULL AND amount IS NOT NULL
), samples AS (
    SELECT month AS trade_month, amount, 1 AS is_current FROM trade
    UNION ALL SELECT (month + INTERVAL 1 MONTH)::DATE, amount, 0 FROM trade
), gaps AS (
    SELECT trade_month, amount, (sum(is_current) OVER whole)::BIGINT AS n_current,
        (sum(1 - is_current) OVER whole)::BIGINT AS n_previous,
        abs(sum(is_current) OVER up_to * n_previous - sum(1 - is_current) OVER up_to * n_current) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY trade_month), up_to AS (PARTITION BY trade_month ORDER BY amount)
)
SELECT trade_month, n_current, n_previous, max(gap) / (n_current * n_previous) AS ks_statistic,
    first(amount ORDER BY gap DESC, amount) AS at_amount
FROM gaps
WHERE n_current > 0 AND n_previous > 0
GROUP BY trade_month, n_current, n_previous
