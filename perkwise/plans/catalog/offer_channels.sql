SELECT DISTINCT id, unnest(CASE WHEN len(channels) > 0 THEN channels ELSE [NULL] END) AS channel
FROM offers
WHERE id IS NOT NULL
