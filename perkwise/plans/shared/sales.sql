-- The purchase log without copies.
SELECT DISTINCT * FROM purchases
