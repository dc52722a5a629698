-- Lower-cased tokens split at each single whitespace character; trailing empty tokens dropped.
WITH t AS (
    SELECT row_id, reviewText,
           regexp_replace(lower(reviewText), '[ \t\n\v\f\r]+$', '') AS trimmed
    FROM book_reviews
    WHERE reviewText IS NOT NULL
)
SELECT row_id,
       CASE WHEN trimmed = '' AND reviewText <> '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(trimmed, '[ \t\n\v\f\r]') END AS words
FROM t
