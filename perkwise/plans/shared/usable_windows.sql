-- uses: showings, usable_offers
SELECT e.exposure_id, e.user_id, e.offer_id, e.channel, o.* EXCLUDE (id), e.start_ts,
    e.start_ts + to_microseconds(round(least(o.duration, 4e6) * 86400e6)::BIGINT) AS end_ts
FROM showings e JOIN usable_offers o ON o.id = e.offer_id
WHERE e.user_id IS NOT NULL AND e.start_ts IS NOT NULL
