-- uses: usable_windows, running_totals
WITH shares AS (
    SELECT exposure_id, amount, count(*) OVER (PARTITION BY purchase_id) AS n,
        sign(amount) * (((abs(amount) * 100)::HUGEINT * 20000 + n) // (2 * n)) AS millionths
    FROM running_totals
)
SELECT offer_id, count(DISTINCT exposure_id) AS n_exposures,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS window_spend,
    (coalesce(sum(millionths), 0)::DECIMAL(26, 0) * 0.000001)::DECIMAL(26, 6) AS shared_spend
FROM usable_windows LEFT JOIN shares USING (exposure_id)
GROUP BY offer_id
