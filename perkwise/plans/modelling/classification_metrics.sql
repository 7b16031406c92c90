-- uses: rewarded_outcomes
SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
    tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (
    SELECT (percent * 0.01)::DECIMAL(3, 2) AS threshold,
        (SELECT count(*) FROM rewarded_outcomes WHERE 100 - difficulty >= percent AND completed) AS tp,
        (SELECT count(*) FROM rewarded_outcomes WHERE 100 - difficulty >= percent AND NOT completed) AS fp,
        (SELECT count(*) FROM rewarded_outcomes WHERE 100 - difficulty < percent AND NOT completed) AS tn,
        (SELECT count(*) FROM rewarded_outcomes WHERE 100 - difficulty < percent AND completed) AS fn
    FROM (VALUES (50), (80), (90), (95)) thresholds(percent)
)
