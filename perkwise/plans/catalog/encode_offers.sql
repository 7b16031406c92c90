SELECT id,
    (list_contains(channels, 'web') IS TRUE)::INT AS channel_web,
    (list_contains(channels, 'email') IS TRUE)::INT AS channel_email,
    (list_contains(channels, 'mobile') IS TRUE)::INT AS channel_mobile,
    (list_contains(channels, 'social') IS TRUE)::INT AS channel_social,
    (offer_type IS NOT DISTINCT FROM 'bogo')::INT AS type_bogo,
    (offer_type IS NOT DISTINCT FROM 'discount')::INT AS type_discount,
    (offer_type IS NOT DISTINCT FROM 'informational')::INT AS type_informational
FROM (SELECT DISTINCT * FROM offers)
