-- uses: accepted_lines
WITH deliveries AS (
    SELECT *, struct_pack(offer_type, reward, difficulty, duration, channels) AS terms
    FROM accepted_lines
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id, delivered_ts)
), changes AS (
    SELECT * FROM deliveries
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY id ORDER BY delivered_ts)
)
SELECT id, (row_number() OVER in_order)::INT AS version, delivered_ts AS valid_from,
    lead(delivered_ts) OVER in_order AS valid_to, offer_type, reward, difficulty, duration, channels
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY delivered_ts)
