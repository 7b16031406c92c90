WITH catalog AS (
    SELECT * REPLACE (CASE WHEN isfinite(duration) THEN duration END AS duration, list_distinct(channels) AS channels)
    FROM (SELECT DISTINCT * FROM offers)
), listed AS (
    SELECT *, unnest(CASE WHEN len(channels) > 0 THEN channels ELSE [NULL] END) AS channel FROM catalog
), memberships AS (
    SELECT 0 AS level, offer_type, channel, id, reward, difficulty, duration FROM listed
    UNION ALL SELECT 1, offer_type, NULL, id, reward, difficulty, duration FROM catalog
    UNION ALL SELECT 2, NULL, channel, id, reward, difficulty, duration FROM listed
    UNION ALL SELECT 3, NULL, NULL, id, reward, difficulty, duration FROM catalog
)
SELECT level, offer_type, channel, count(DISTINCT id) AS n_offers,
    min(reward) AS min_reward, avg(reward) AS mean_reward, max(reward) AS max_reward,
    min(difficulty) AS min_difficulty, avg(difficulty) AS mean_difficulty, max(difficulty) AS max_difficulty,
    min(duration) AS min_duration, avg(duration) AS mean_duration, max(duration) AS max_duration
FROM memberships
GROUP BY level, offer_type, channel
