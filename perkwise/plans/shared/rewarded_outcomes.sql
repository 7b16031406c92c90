-- uses: outcomes
SELECT *, completed::INT AS label FROM outcomes WHERE offer_type IS DISTINCT FROM 'informational'
