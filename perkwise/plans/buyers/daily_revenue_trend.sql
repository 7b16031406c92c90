-- uses: sales, showings
WITH trade AS (
    SELECT ts::DATE AS trade_day, user_id, amount FROM sales WHERE ts IS NOT NULL AND amount IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(trade_day), max(trade_day), INTERVAL 1 DAY))::DATE AS trade_day FROM trade
), daily AS (
    SELECT trade_day, count(amount) AS n_purchases, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
        count(DISTINCT user_id) AS buyers
    FROM days LEFT JOIN trade USING (trade_day)
    GROUP BY trade_day
)
SELECT *, (SELECT count(*) FROM showings WHERE start_ts::DATE = trade_day) AS n_exposures,
    CASE WHEN row_number() OVER (ORDER BY trade_day) >= 7
        THEN avg(revenue) OVER (ORDER BY trade_day ROWS 6 PRECEDING) END AS revenue_avg_7d,
    (revenue - lag(revenue, 7) OVER (ORDER BY trade_day))::DECIMAL(22, 2) AS week_change
FROM daily
