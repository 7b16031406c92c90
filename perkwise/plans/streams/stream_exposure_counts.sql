-- uses: usable_windows
SELECT span_start, offer_type, count(*) AS n_exposures, sum(reward)::BIGINT AS reward_promised
FROM (SELECT (start_ts::DATE - unnest(range(7))::INT)::TIMESTAMP AS span_start, * FROM usable_windows)
GROUP BY span_start, offer_type
