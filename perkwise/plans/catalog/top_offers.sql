WITH candidates AS (
    SELECT DISTINCT id, offer_type, reward FROM offers WHERE id IS NOT NULL
), lists AS (
    SELECT 'type' AS scope, offer_type, id, reward FROM candidates
    UNION ALL SELECT 'overall', NULL, id, reward FROM candidates
)
SELECT scope, offer_type,
    (row_number() OVER (PARTITION BY scope, offer_type ORDER BY reward DESC NULLS LAST, id))::INT AS place,
    id, reward
FROM lists
QUALIFY place <= 10
