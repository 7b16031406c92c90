-- uses: trial_weeks
WITH adjusted AS (
    SELECT *, y - x * if(min(x) OVER offer < max(x) OVER offer, regr_slope(y, x) OVER offer, 0) AS z
    FROM trial_weeks WINDOW offer AS (PARTITION BY offer_id)
), influences AS (
    SELECT offer_id, user_id, if(holdout, -1, 1) * (z - avg(z) OVER arm) / count(*) OVER arm AS influence
    FROM adjusted WINDOW arm AS (PARTITION BY offer_id, holdout)
), errors AS (
    SELECT offer_id, sqrt(sum(total * total)) AS std_error
    FROM (SELECT offer_id, sum(influence) AS total FROM influences GROUP BY offer_id, user_id) GROUP BY offer_id
), effects AS (
    SELECT offer_id, count(*) FILTER (NOT holdout) AS n_offered, count(*) FILTER (holdout) AS n_held_out,
        avg(y) FILTER (NOT holdout) - avg(y) FILTER (holdout) AS raw_effect,
        avg(z) FILTER (NOT holdout) - avg(z) FILTER (holdout) AS effect
    FROM adjusted GROUP BY offer_id
)
SELECT effects.*, if(effect IS NULL, NULL, std_error) AS std_error FROM effects JOIN errors USING (offer_id)
