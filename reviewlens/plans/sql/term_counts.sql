-- Occurrences of each lower-cased ASCII word in each product's reviews.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL), counts AS (SELECT asin, term, count(*) AS count FROM words GROUP BY asin, term)
SELECT asin, term, count FROM counts
