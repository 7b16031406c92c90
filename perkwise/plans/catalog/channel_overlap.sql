-- uses: offer_channels
SELECT channel_a, channel_b, n_a + n_b - n_either AS n_both, n_either,
    n_either - n_b AS n_only_a, n_either - n_a AS n_only_b,
    (n_a + n_b - n_either) / nullif(n_either, 0) AS jaccard
FROM (
    SELECT channel_a, channel_b,
        (SELECT count(*) FROM offer_channels WHERE channel = channel_a) AS n_a,
        (SELECT count(*) FROM offer_channels WHERE channel = channel_b) AS n_b,
        (SELECT count(DISTINCT id) FROM offer_channels WHERE channel IN (channel_a, channel_b)) AS n_either
    FROM (VALUES ('email', 'mobile'), ('email', 'social'), ('email', 'web'),
        ('mobile', 'social'), ('mobile', 'web'), ('social', 'web')) pairs(channel_a, channel_b)
)
