-- Exact TF-IDF of every (product, word).
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL), counts AS (SELECT asin, term, count(*) AS count FROM words GROUP BY asin, term), scores AS (
    SELECT asin, term, count,
           count / sum(count) OVER (PARTITION BY asin) AS tf,
           count(*) OVER (PARTITION BY term) AS doc_freq,
           ln((SELECT count(DISTINCT asin) FROM counts) / count(*) OVER (PARTITION BY term)) AS idf
    FROM counts
)
SELECT asin, term, tf, doc_freq, idf, tf * idf AS tfidf FROM scores
