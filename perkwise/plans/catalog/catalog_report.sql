-- uses: parsed_lines
SELECT offer_type, count(DISTINCT id) AS n_offers,
    min(reward) AS min_reward, avg(reward) AS mean_reward, max(reward) AS max_reward,
    min(difficulty) AS min_difficulty, avg(difficulty) AS mean_difficulty, max(difficulty) AS max_difficulty,
    min(duration) AS min_duration, avg(duration) AS mean_duration, max(duration) AS max_duration
FROM (SELECT DISTINCT id, offer_type, reward, difficulty, duration, channels FROM parsed_lines)
WHERE offer_type IN ('bogo', 'discount') AND difficulty <= 15
    AND list_has_any(channels, ['mobile', 'social']) AND list_has_all(channels, ['web', 'email'])
GROUP BY ROLLUP (offer_type)
HAVING count(*) > 0
