-- Metadata rows with a key and a real price.
SELECT asin, price FROM book_meta WHERE asin IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
