-- uses: latest_lines, settled_offers
SELECT id, CASE WHEN id IN (SELECT id FROM settled_offers) THEN 'replaced' ELSE 'inserted' END AS action,
    line_id, offer_type, reward, difficulty, duration, channels
FROM latest_lines
UNION ALL
SELECT id, 'kept', NULL, offer_type, reward, difficulty, duration,
    CASE WHEN channels IS NOT NULL THEN coalesce(array_to_string(list_sort(channels), ','), '') END
FROM settled_offers
WHERE id NOT IN (SELECT id FROM latest_lines)
