-- BM25 over all reviews (k1 = 1.2, b = 0.75).
WITH texts AS (
  SELECT row_id, asin, list_transform(regexp_extract_all(reviewText, '[A-Za-z0-9]+'), lambda w: lower(w)) AS words
  FROM book_reviews
), documents AS (
  SELECT *, len(words) AS length FROM texts WHERE len(words) > 0
), size AS (
  SELECT count(*) AS n, avg(length) AS mean FROM documents
), searches AS (
  SELECT search, unnest(string_split(search, ' ')) AS word
  FROM (VALUES ('wonderful characters'), ('boring predictable ending'), ('free short story')) AS s(search)
), counts AS (
  SELECT row_id, asin, length, word, count(*) AS tf
  FROM (SELECT row_id, asin, length, unnest(words) AS word FROM documents)
  WHERE word IN (SELECT word FROM searches)
  GROUP BY ALL
), weights AS (
  SELECT word, ln(1 + (n - count(*) + 0.5) / (count(*) + 0.5)) AS weight FROM counts, size GROUP BY word, n
), hits AS (
  SELECT search, row_id, asin, sum(weight * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean))) AS score
  FROM searches JOIN counts USING (word) JOIN weights USING (word), size
  GROUP BY search, row_id, asin
)
SELECT search, (row_number() OVER best)::INT AS rank, row_id, asin, score
FROM hits
WINDOW best AS (PARTITION BY search ORDER BY round(score, 6) DESC, row_id)
QUALIFY rank <= 10
