-- Every (product, word) count ranked by count descending, then product and word.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL), counts AS (SELECT asin, term, count(*) AS count FROM words GROUP BY asin, term)
SELECT row_number() OVER (ORDER BY count DESC, asin, term) AS rank, asin, term, count FROM counts
