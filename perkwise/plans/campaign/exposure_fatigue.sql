-- uses: rewarded_outcomes, showings
SELECT recent_exposures, seen_recently, count(*) AS n_exposures, sum(label)::BIGINT AS completions,
    avg(label) AS completion_rate
FROM (
    SELECT o.exposure_id, o.label, count(e.exposure_id) AS recent_exposures,
        bool_or(e.offer_id = o.offer_id) IS TRUE AS seen_recently
    FROM rewarded_outcomes o
    LEFT JOIN showings e ON e.user_id = o.user_id
        AND e.start_ts >= o.start_ts - INTERVAL 30 DAY AND e.start_ts < o.start_ts
    GROUP BY o.exposure_id, o.label
)
GROUP BY ALL
