-- uses: sales
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_purchases, sum(amount)::DECIMAL(22, 2) AS revenue,
    count(*) FILTER (amount < 0) AS n_refunds, count(*) FILTER (logged_ts > ts + INTERVAL 24 HOUR) AS n_late
FROM sales
WHERE ts IS NOT NULL AND amount IS NOT NULL
GROUP BY hour_start
