-- Helpful votes per product from "[yes, total]" texts; malformed values counted apart.
WITH parsed AS (
    SELECT asin, helpful,
           CASE WHEN regexp_full_match(helpful, '\[[0-9]+, [0-9]+\]')
                     AND TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', 1) AS BIGINT)
                         <= TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', 2) AS BIGINT)
                THEN TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', 1) AS BIGINT) END AS yes,
           CASE WHEN regexp_full_match(helpful, '\[[0-9]+, [0-9]+\]')
                     AND TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', 1) AS BIGINT)
                         <= TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', 2) AS BIGINT)
                THEN TRY_CAST(regexp_extract(helpful, '\[([0-9]+), ([0-9]+)\]', 2) AS BIGINT) END AS total
    FROM book_reviews
    WHERE asin IS NOT NULL
), per_product AS (
    SELECT asin, count(*) AS reviews,
           count(*) FILTER (WHERE total > 0) AS voted_reviews,
           coalesce(sum(yes), 0) AS helpful_votes,
           coalesce(sum(total), 0) AS total_votes,
           count(*) FILTER (WHERE helpful IS NOT NULL AND total IS NULL) AS malformed
    FROM parsed
    GROUP BY asin
)
SELECT asin, reviews, voted_reviews, helpful_votes, total_votes,
       CASE WHEN total_votes <> 0 THEN helpful_votes / total_votes END AS helpful_share, malformed
FROM per_product
