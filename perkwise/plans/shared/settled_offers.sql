-- The ids that have exactly one distinct catalog row.
SELECT * FROM (SELECT DISTINCT * FROM offers WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
