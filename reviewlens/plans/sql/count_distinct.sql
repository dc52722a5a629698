-- Number of products whose reviews hold at least one word.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL)
SELECT count(DISTINCT asin) AS documents FROM words
