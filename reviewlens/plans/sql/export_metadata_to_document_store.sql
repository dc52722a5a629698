-- The nested product rows as copied to the document store.
SELECT * FROM book_meta
