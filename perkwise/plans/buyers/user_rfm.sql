-- uses: sales
WITH buyers AS (
    SELECT user_id, (max(max(ts)::DATE) OVER () - max(ts)::DATE)::INT AS recency_days,
        count(*) AS n_purchases, sum(amount)::DECIMAL(22, 2) AS spend
    FROM sales
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount > 0
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
