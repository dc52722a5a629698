-- Prices rounded to 32-bit floats.
SELECT asin, price::FLOAT AS price_float FROM book_meta
