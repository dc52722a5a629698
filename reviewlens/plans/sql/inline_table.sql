-- Reviews per star rating with its sentiment band.
WITH bands(overall, band) AS (VALUES (1, 'negative'), (2, 'negative'), (3, 'neutral'), (4, 'positive'), (5, 'positive'))
SELECT r.overall, b.band, count(*) AS reviews
FROM book_reviews r LEFT JOIN bands b ON r.overall = b.overall
GROUP BY r.overall, b.band
