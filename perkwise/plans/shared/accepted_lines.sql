-- The lines that hold a complete, sound offer, with their channels as sorted text.
-- uses: parsed_lines
SELECT id, line_id, delivered_ts, offer_type, reward, difficulty, duration,
    array_to_string(list_sort(channels), ',') AS channels
FROM parsed_lines
WHERE id IS NOT NULL AND offer_type IS NOT NULL
    AND reward >= 0 AND difficulty >= 0 AND duration > 0 AND isfinite(duration)
    AND len(channels) > 0 AND list_unique(channels) = len(channels)
