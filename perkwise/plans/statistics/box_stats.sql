-- Works in cents, where quartiles and fences are exact in floating point.
-- uses: outcomes
WITH boxed AS (
    SELECT offer_type, (window_spend * 100)::DOUBLE AS x, quantile_cont(x, 0.25) OVER kind AS low,
        quantile_cont(x, 0.5) OVER kind AS middle, quantile_cont(x, 0.75) OVER kind AS high,
        x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM outcomes
    WINDOW kind AS (PARTITION BY offer_type)
)
SELECT offer_type, count(*) AS n_values, low / 100 AS q1, middle / 100 AS median, high / 100 AS q3,
    min(x) FILTER (inside) / 100 AS whisker_low, max(x) FILTER (inside) / 100 AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY offer_type, low, middle, high
