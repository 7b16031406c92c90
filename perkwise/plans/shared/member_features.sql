-- Members with their side of the split, present attributes and lifetime buying.
-- uses: sales
SELECT m.user_id,
    CASE WHEN ('0x' || substr(md5('42:' || m.user_id), 1, 8))::BIGINT % 100 < 20
        THEN 'test' ELSE 'train' END AS split,
    m.age::DOUBLE AS age, CASE WHEN isfinite(m.income) THEN m.income END AS income,
    coalesce(t.n, 0)::DOUBLE AS n_purchases, coalesce(t.spend, 0)::DOUBLE AS spend
FROM members m
LEFT JOIN (SELECT user_id, count(amount) AS n, sum(amount) AS spend FROM sales GROUP BY user_id) t USING (user_id)
