-- Metadata rows priced above zero.
SELECT asin, price FROM book_meta WHERE price > 0 AND NOT isnan(price)
