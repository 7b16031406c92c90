-- uses: settled_offers
SELECT * FROM settled_offers
WHERE reward >= 0 AND difficulty >= 0 AND duration > 0 AND isfinite(duration)
