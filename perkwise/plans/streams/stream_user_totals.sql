-- uses: sales
SELECT user_id, count(*) AS n_purchases, sum(amount)::DECIMAL(22, 2) AS spend, min(ts) AS first_ts,
    max(ts) AS last_ts, last(amount ORDER BY ts, purchase_id) AS last_amount
FROM sales
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
GROUP BY user_id
