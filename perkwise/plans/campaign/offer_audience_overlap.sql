WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY offer_id) AS audience
    FROM (SELECT DISTINCT user_id, offer_id FROM exposures WHERE user_id IS NOT NULL AND offer_id IS NOT NULL)
), pairs AS (
    SELECT a.offer_id, b.offer_id AS other_offer_id, count(*) AS shared_users,
        count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.offer_id <> b.offer_id
    GROUP BY a.offer_id, b.offer_id, a.audience, b.audience
)
SELECT offer_id, (row_number() OVER (PARTITION BY offer_id ORDER BY jaccard DESC, other_offer_id))::INT AS place,
    other_offer_id, shared_users, jaccard
FROM pairs
QUALIFY place <= 5
