-- uses: sales
SELECT year(joined_on)::INT AS joined_year, count(DISTINCT user_id) AS n_members,
    count(DISTINCT user_id) FILTER (age IS NOT NULL AND isfinite(income)) AS n_with_profile,
    count(DISTINCT user_id) FILTER (amount IS NOT NULL) AS n_buyers,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS spend, spend::DOUBLE / n_members AS spend_per_member
FROM members LEFT JOIN sales USING (user_id)
GROUP BY joined_year
