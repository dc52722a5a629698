-- Reviewer names lower-cased with outer spaces removed.
SELECT row_id, trim(lower(reviewerName), ' ') AS name_clean FROM book_reviews
