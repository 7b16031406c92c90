-- uses: member_features
SELECT user_id, split,
    coalesce(m.age, (SELECT median(age) FROM member_features WHERE split = 'train')) AS age,
    coalesce(m.income, (SELECT avg(income) FROM member_features WHERE split = 'train')) AS income,
    m.age IS NULL AS age_missing, m.income IS NULL AS income_missing
FROM member_features m
