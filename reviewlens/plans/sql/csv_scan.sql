-- Well-formed review CSV records: ten fields, integer first field, empty or integer rating and time.
WITH cut AS (
    SELECT record_no, record,
           regexp_full_match(record, '(?s)(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){9}') AS ten,
           regexp_extract_all(record, '(?s)(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
    FROM review_lines
    WHERE record <> '' AND record <> ',asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime'
), fields AS (
    SELECT record_no, ten,
           list_transform(raw, lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                                              WHEN f = '' THEN NULL ELSE f END) AS f
    FROM cut
), typed AS (
    SELECT record_no, ten, f,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS review_id,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS overall,
           CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS unixReviewTime
    FROM fields
)
SELECT record_no, review_id, f[2] AS asin, f[3] AS helpful, overall, f[5] AS reviewText, f[6] AS reviewTime,
       f[7] AS reviewerID, f[8] AS reviewerName, f[9] AS summary, unixReviewTime
FROM typed
WHERE ten AND review_id IS NOT NULL
  AND (f[4] IS NULL OR f[4] = '' OR overall IS NOT NULL)
  AND (f[10] IS NULL OR f[10] = '' OR unixReviewTime IS NOT NULL)
