-- One row per ASCII word occurrence with its 0-based position in the review.
WITH t AS (
    SELECT row_id, asin, regexp_extract_all(reviewText, '[A-Za-z0-9]+') AS ws
    FROM book_reviews
    WHERE reviewText IS NOT NULL AND len(regexp_extract_all(reviewText, '[A-Za-z0-9]+')) > 0
)
SELECT row_id, asin, unnest(range(len(ws)))::INTEGER AS pos, lower(unnest(ws)) AS word FROM t
