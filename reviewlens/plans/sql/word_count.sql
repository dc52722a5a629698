-- U+0020-separated pieces of each review text.
SELECT row_id, (strlen(reviewText) - strlen(replace(reviewText, ' ', '')) + 1)::INTEGER AS word_count FROM book_reviews
