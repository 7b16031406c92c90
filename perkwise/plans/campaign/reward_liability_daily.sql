-- uses: rewarded_outcomes
WITH days AS (
    SELECT unnest(generate_series(min(start_ts)::DATE, max(start_ts)::DATE, INTERVAL 1 DAY))::DATE AS ledger_day
    FROM rewarded_outcomes
), rewards AS (
    SELECT reward, completed, start_ts::DATE AS opened, coalesce(completed_ts, end_ts)::DATE AS closed
    FROM rewarded_outcomes
)
SELECT ledger_day,
    coalesce(sum(reward) FILTER (opened = ledger_day), 0)::BIGINT AS promised,
    coalesce(sum(reward) FILTER (closed = ledger_day AND completed), 0)::BIGINT AS paid,
    coalesce(sum(reward) FILTER (closed = ledger_day AND NOT completed), 0)::BIGINT AS expired,
    coalesce(sum(reward) FILTER (closed > ledger_day), 0)::BIGINT AS outstanding
FROM days LEFT JOIN rewards ON ledger_day BETWEEN opened AND closed
GROUP BY ledger_day
