-- uses: accepted_lines, latest_lines
SELECT id, n_lines, first_delivered_ts, last_delivered_ts, offer_type, reward, difficulty, duration, channels
FROM latest_lines
JOIN (
    SELECT id, count(*) AS n_lines, min(delivered_ts) AS first_delivered_ts, max(delivered_ts) AS last_delivered_ts
    FROM accepted_lines GROUP BY id
) USING (id)
