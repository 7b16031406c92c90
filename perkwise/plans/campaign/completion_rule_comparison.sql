-- uses: rewarded_outcomes
WITH rules AS (
    SELECT offer_type, reward, difficulty, unnest(['cumulative', 'single']) AS rule, unnest([peak, largest]) AS best
    FROM rewarded_outcomes
), scenarios AS (
    SELECT *, unnest([50, 75, 100, 125, 150, 200]) AS threshold_percent FROM rules
), judged AS (
    SELECT *, (best * 100)::HUGEINT >= difficulty::HUGEINT * threshold_percent AS met FROM scenarios
)
SELECT offer_type, rule, threshold_percent, count(*) AS n_exposures, count(*) FILTER (met) AS completions,
    coalesce(sum(reward) FILTER (met), 0)::BIGINT AS reward_paid
FROM judged
GROUP BY ALL
