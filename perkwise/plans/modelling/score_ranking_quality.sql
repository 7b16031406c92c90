-- ROC AUC by the rank sum of the completions; average precision as the mean precision at each of them.
-- uses: outcomes_with_history
WITH ranked AS (
    SELECT label, (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank,
        avg(label) OVER (ORDER BY score DESC) AS precision_here
    FROM outcomes_with_history
)
SELECT count(*) AS n_exposures, count(*) FILTER (label = 1) AS completions,
    (sum(label * mid_rank) - completions * (completions + 1) / 2)
        / nullif(completions * (n_exposures - completions), 0) AS roc_auc,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
