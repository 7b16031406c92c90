WITH checked AS (
    SELECT id, [
        CASE WHEN id IS NULL OR offer_type IS NULL OR reward IS NULL OR difficulty IS NULL OR duration IS NULL
            OR channels IS NULL OR count(*) OVER (PARTITION BY id) > 1 THEN 'R1' END,
        CASE WHEN reward < 0 OR difficulty < 0 OR duration <= 0 OR NOT isfinite(duration) THEN 'R2' END,
        CASE WHEN len(channels) = 0 OR list_unique(channels) < len(channels) THEN 'R3' END,
        CASE WHEN offer_type NOT IN ('bogo', 'discount', 'informational')
            OR NOT list_has_all(['web', 'email', 'mobile', 'social'], channels)
            OR NOT regexp_full_match(id, '[0-9a-f]{32}') THEN 'R4' END,
        CASE WHEN offer_type = 'bogo' AND reward <> difficulty THEN 'R5' END,
        CASE WHEN offer_type = 'discount' AND (reward <= 0 OR reward >= difficulty) THEN 'R6' END,
        CASE WHEN offer_type = 'informational' AND (reward <> 0 OR difficulty <> 0) THEN 'R7' END
    ] AS broken
    FROM offers
)
SELECT id, rule, CASE WHEN rule <= 'R3' THEN 'error' ELSE 'warning' END AS severity
FROM (SELECT id, unnest(broken) AS rule FROM checked)
WHERE rule IS NOT NULL
