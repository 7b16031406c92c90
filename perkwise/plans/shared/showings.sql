-- The exposure log without copies.
SELECT DISTINCT * FROM exposures
