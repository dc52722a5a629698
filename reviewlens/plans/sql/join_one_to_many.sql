-- Every metadata row paired with every review of the same product.
SELECT m.asin AS meta_asin, m.title, m.price, r.row_id, r.asin AS review_asin, r.reviewText
FROM book_meta m JOIN book_reviews r ON m.asin = r.asin
