-- uses: sales
WITH bought AS (
    SELECT user_id, amount, date_trunc('week', ts)::DATE AS week,
        date_trunc('week', min(ts) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM sales
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount > 0
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
        unnest(generate_series(0, ((SELECT max(week) FROM bought) - cohort_week) // 7))::INT AS weeks_since
    FROM bought GROUP BY cohort_week
)
SELECT g.cohort_week, g.weeks_since, g.cohort_users, count(DISTINCT b.user_id) AS active_users,
    coalesce(sum(b.amount), 0)::DECIMAL(22, 2) AS spend, active_users / g.cohort_users AS retention
FROM grid g
LEFT JOIN bought b ON b.cohort_week = g.cohort_week AND b.week = g.cohort_week + 7 * g.weeks_since
GROUP BY g.cohort_week, g.weeks_since, g.cohort_users
