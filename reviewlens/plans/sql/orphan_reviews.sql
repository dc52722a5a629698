-- Reviews whose product has no metadata row.
SELECT row_id, asin FROM book_reviews r
WHERE asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM book_meta m WHERE m.asin = r.asin)
