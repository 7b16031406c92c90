-- uses: sales
WITH binned AS (
    SELECT date_trunc('month', ts)::DATE AS trade_month, least((amount * 100)::BIGINT // 250 + 1, 20) AS bin
    FROM sales WHERE amount BETWEEN 0 AND 50
), grid AS (
    SELECT trade_month, unnest(generate_series(1, 20))::INT AS bin FROM binned GROUP BY trade_month
)
SELECT g.trade_month, g.bin, (g.bin - 1) * 2.5::DOUBLE AS bin_low, g.bin * 2.5::DOUBLE AS bin_high,
    count(b.bin) AS n_purchases
FROM grid g LEFT JOIN binned b ON b.trade_month IS NOT DISTINCT FROM g.trade_month AND b.bin = g.bin
GROUP BY g.trade_month, g.bin
