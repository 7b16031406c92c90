-- uses: member_features
WITH names AS (
    SELECT unnest(['age', 'income', 'n_purchases', 'spend']) AS name
), cells AS (
    UNPIVOT member_features ON age, income, n_purchases, spend INTO NAME name VALUE x
), ranked AS (
    SELECT a.name AS col_a, b.name AS col_b,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a, (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.name < b.name
    WINDOW by_a AS (PARTITION BY a.name, b.name ORDER BY a.x), by_b AS (PARTITION BY a.name, b.name ORDER BY b.x)
)
SELECT a.name AS col_a, b.name AS col_b, count(rank_a) AS n,
    CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS rho
FROM names a JOIN names b ON a.name < b.name
LEFT JOIN ranked r ON r.col_a = a.name AND r.col_b = b.name
GROUP BY a.name, b.name
