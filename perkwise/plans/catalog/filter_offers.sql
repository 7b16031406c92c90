-- uses: usable_offers
SELECT id, offer_type, reward, difficulty, duration, array_to_string(list_sort(channels), ',') AS channels
FROM usable_offers
WHERE offer_type IN ('bogo', 'discount') AND difficulty <= 10
    AND list_has_any(channels, ['mobile', 'social']) AND list_contains(channels, 'email')
