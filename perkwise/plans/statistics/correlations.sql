-- uses: outcomes
WITH names AS (
    SELECT unnest(['age', 'difficulty', 'duration', 'income', 'reward', 'window_spend']) AS name
), cells AS (
    SELECT exposure_id, name, x / greatest(max(abs(x)) OVER (PARTITION BY name), 1) AS x FROM (
        SELECT exposure_id, unnest(['age', 'difficulty', 'duration', 'income', 'reward', 'window_spend']) AS name,
            unnest([age, difficulty, duration, income, reward, window_spend::DOUBLE]) AS x
        FROM outcomes LEFT JOIN members USING (user_id)
    ) WHERE isfinite(x)
), figures AS (
    SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b ON a.exposure_id = b.exposure_id AND a.name < b.name
    GROUP BY a.name, b.name
)
SELECT a.name AS col_a, b.name AS col_b, coalesce(f.n, 0) AS n, f.r
FROM names a JOIN names b ON a.name < b.name
LEFT JOIN figures f ON f.col_a = a.name AND f.col_b = b.name
