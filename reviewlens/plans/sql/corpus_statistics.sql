-- Size figures of the review corpus.
WITH words AS (SELECT asin, lower(unnest(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))) AS term FROM book_reviews WHERE asin IS NOT NULL), counts AS (SELECT asin, term, count(*) AS count FROM words GROUP BY asin, term)
SELECT (SELECT count(*) FROM book_reviews) AS reviews,
       (SELECT count(reviewText) FROM book_reviews) AS with_text,
       (SELECT coalesce(sum(len(regexp_extract_all(reviewText, '[A-Za-z0-9]+'))), 0) FROM book_reviews) AS tokens,
       (SELECT count(DISTINCT term) FROM counts) AS terms,
       (SELECT count(DISTINCT asin) FROM counts) AS documents,
       (SELECT count(*) FROM counts) AS pairs
