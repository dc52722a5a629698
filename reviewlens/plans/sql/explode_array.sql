-- One row per 'also bought' entry of each metadata row.
SELECT asin, unnest(related.also_bought) AS bought_asin FROM book_meta
