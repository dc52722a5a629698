-- Products containing each word after every review has arrived.
WITH words AS (
    SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term
    FROM book_reviews WHERE asin IS NOT NULL
)
SELECT term, count(DISTINCT asin) AS doc_freq FROM words GROUP BY term
