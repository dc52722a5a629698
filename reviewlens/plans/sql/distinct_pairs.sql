-- Every distinct (word, product) pair.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL)
SELECT DISTINCT term, asin FROM words
