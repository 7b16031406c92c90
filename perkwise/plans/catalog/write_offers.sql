SELECT unnest(['json', 'parquet']) AS file_format, id, offer_type, reward, difficulty, duration,
    CASE WHEN channels IS NOT NULL THEN coalesce(array_to_string(list_sort(channels), ','), '') END AS channels
FROM offers
