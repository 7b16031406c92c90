-- uses: outcomes
SELECT offer_type, channel, count(*) AS n_exposures, count(peak) AS n_active,
    count(*) FILTER (offer_type IS DISTINCT FROM 'informational' AND peak * 2 >= difficulty) AS n_halfway,
    count(completed_ts) AS completions
FROM outcomes
GROUP BY offer_type, channel
