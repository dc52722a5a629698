-- Unsmoothed inverse document frequency of every word over products.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL), counts AS (SELECT asin, term, count(*) AS count FROM words GROUP BY asin, term),
n AS (SELECT count(DISTINCT asin) AS n FROM counts)
SELECT term, count(*) AS doc_freq, any_value(n.n) AS num_docs, ln(any_value(n.n) / count(*)) AS idf
FROM counts, n
GROUP BY term
