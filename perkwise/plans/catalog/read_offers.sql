-- uses: parsed_lines
SELECT id, offer_type, reward, difficulty, duration,
    CASE WHEN channels IS NOT NULL THEN coalesce(array_to_string(list_sort(channels), ','), '') END AS channels,
    CASE WHEN NOT well_formed THEN line_text END AS corrupt_record
FROM parsed_lines
