-- Rewarded outcomes with the user's buying in the 30 days before, and the score made from it.
-- uses: rewarded_outcomes, usable_windows, sales
SELECT o.*, coalesce(h.n, 0) AS prior_count, coalesce(h.spend, 0)::DECIMAL(22, 2) AS prior_spend,
    (coalesce(h.spend, 0) - o.difficulty)::DECIMAL(22, 2) AS score
FROM rewarded_outcomes o
LEFT JOIN (
    SELECT w.exposure_id, count(p.amount) AS n, sum(p.amount) AS spend
    FROM usable_windows w
    JOIN sales p ON p.user_id = w.user_id AND p.ts >= w.start_ts - INTERVAL 30 DAY AND p.ts < w.start_ts
    GROUP BY w.exposure_id
) h USING (exposure_id)
