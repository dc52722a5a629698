WITH pairs AS (SELECT DISTINCT asin, reviewerID FROM book_reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL),
     sizes AS (SELECT asin, count(*) AS n FROM pairs GROUP BY asin),
     common AS (
         SELECT l.asin, r.asin AS also_asin, count(*) AS common
         FROM pairs l JOIN pairs r ON l.reviewerID = r.reviewerID AND l.asin <> r.asin
         GROUP BY l.asin, r.asin),
     scored AS (
         SELECT c.asin, c.also_asin, c.common, c.common / (a.n + b.n - c.common)::DOUBLE AS similarity
         FROM common c JOIN sizes a ON a.asin = c.asin JOIN sizes b ON b.asin = c.also_asin)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, common DESC, also_asin)::INT AS rank,
       also_asin, common, similarity
FROM scored
QUALIFY rank <= 10
