SELECT offer_type,
    count(DISTINCT id) FILTER (list_contains(channels, 'web')) AS web,
    count(DISTINCT id) FILTER (list_contains(channels, 'email')) AS email,
    count(DISTINCT id) FILTER (list_contains(channels, 'mobile')) AS mobile,
    count(DISTINCT id) FILTER (list_contains(channels, 'social')) AS social
FROM offers
GROUP BY offer_type
