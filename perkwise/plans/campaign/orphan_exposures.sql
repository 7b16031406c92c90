-- uses: showings, settled_offers, usable_offers
SELECT exposure_id, user_id, offer_id, start_ts,
    CASE WHEN offer_id IS NULL THEN 'missing'
        WHEN offer_id NOT IN (SELECT id FROM offers WHERE id IS NOT NULL) THEN 'unknown'
        WHEN offer_id NOT IN (SELECT id FROM settled_offers) THEN 'conflicting'
        ELSE 'bad_terms' END AS reason
FROM showings ANTI JOIN usable_offers ON id = offer_id
