-- uses: showings, accepted_lines
SELECT e.exposure_id, l.line_id, l.offer_type, l.reward, l.difficulty, l.duration
FROM showings e
ASOF LEFT JOIN (
    SELECT * FROM accepted_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY id, delivered_ts)
) l ON l.id = e.offer_id AND l.delivered_ts <= e.start_ts
