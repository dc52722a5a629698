-- Each (word, product) pair beside the number of products containing the word.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL), counts AS (SELECT asin, term, count(*) AS count FROM words GROUP BY asin, term)
SELECT term, asin, count(*) OVER (PARTITION BY term) AS doc_freq FROM counts
