-- Hashed, smoothed TF-IDF vectors of 20 buckets for every review with text.
-- Murmur3 x86_32 (seed 42) of each token's UTF-8 bytes, non-negative remainder by 20, written out in SQL.
WITH docs AS (
    SELECT row_id, asin,
           CASE WHEN regexp_replace(lower(reviewText), '[ \t\n\v\f\r]+$', '') = '' AND reviewText <> '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(regexp_replace(lower(reviewText), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END AS words
    FROM book_reviews
    WHERE reviewText IS NOT NULL
),
tokens AS (
    SELECT row_id, unnest(words) AS token FROM docs
),
hx AS (
    SELECT *, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM tokens
), h1 AS (
    SELECT *, list_reduce(list_transform(range(n // 4), lambda j: (('0x' || substr(hx, 2 * (4 * j) + 1, 2))::UBIGINT | (('0x' || substr(hx, 2 * (4 * j + 1) + 1, 2))::UBIGINT << 8) | (('0x' || substr(hx, 2 * (4 * j + 2) + 1, 2))::UBIGINT << 16) | (('0x' || substr(hx, 2 * (4 * j + 3) + 1, 2))::UBIGINT << 24))),
                          lambda acc, b: ((((((xor(acc, (((((((((b) * 3432918353::UBIGINT) & 4294967295::UBIGINT)) & 131071::UBIGINT) << 15 | (((((b) * 3432918353::UBIGINT) & 4294967295::UBIGINT)) >> 17))) * 461845907::UBIGINT) & 4294967295::UBIGINT))) & 524287::UBIGINT) << 13 | ((xor(acc, (((((((((b) * 3432918353::UBIGINT) & 4294967295::UBIGINT)) & 131071::UBIGINT) << 15 | (((((b) * 3432918353::UBIGINT) & 4294967295::UBIGINT)) >> 17))) * 461845907::UBIGINT) & 4294967295::UBIGINT))) >> 19))) * 5 + 3864292196::UBIGINT) & 4294967295::UBIGINT), 42::UBIGINT) AS h1
    FROM hx
), h2 AS (
    SELECT *, xor(CASE WHEN n % 4 = 0 THEN h1 ELSE xor(h1, (((((((((CASE n % 4 WHEN 1 THEN ('0x' || substr(hx, 2 * (n - 1) + 1, 2))::UBIGINT WHEN 2 THEN (('0x' || substr(hx, 2 * (n - 2) + 1, 2))::UBIGINT | (('0x' || substr(hx, 2 * (n - 1) + 1, 2))::UBIGINT << 8)) WHEN 3 THEN (('0x' || substr(hx, 2 * (n - 3) + 1, 2))::UBIGINT | (('0x' || substr(hx, 2 * (n - 2) + 1, 2))::UBIGINT << 8) | (('0x' || substr(hx, 2 * (n - 1) + 1, 2))::UBIGINT << 16)) END) * 3432918353::UBIGINT) & 4294967295::UBIGINT)) & 131071::UBIGINT) << 15 | (((((CASE n % 4 WHEN 1 THEN ('0x' || substr(hx, 2 * (n - 1) + 1, 2))::UBIGINT WHEN 2 THEN (('0x' || substr(hx, 2 * (n - 2) + 1, 2))::UBIGINT | (('0x' || substr(hx, 2 * (n - 1) + 1, 2))::UBIGINT << 8)) WHEN 3 THEN (('0x' || substr(hx, 2 * (n - 3) + 1, 2))::UBIGINT | (('0x' || substr(hx, 2 * (n - 2) + 1, 2))::UBIGINT << 8) | (('0x' || substr(hx, 2 * (n - 1) + 1, 2))::UBIGINT << 16)) END) * 3432918353::UBIGINT) & 4294967295::UBIGINT)) >> 17))) * 461845907::UBIGINT) & 4294967295::UBIGINT)) END, n::UBIGINT) AS h2 FROM h1
), h3 AS (
    SELECT *, (((xor(h2, h2 >> 16)) * 2246822507::UBIGINT) & 4294967295::UBIGINT) AS h3 FROM h2
), h4 AS (
    SELECT *, (((xor(h3, h3 >> 13)) * 3266489909::UBIGINT) & 4294967295::UBIGINT) AS h4 FROM h3
), hashed AS (
    SELECT *, xor(h4, h4 >> 16) AS h5 FROM h4
), bucketed AS (
    SELECT *, (((CASE WHEN h5 >= 2147483648 THEN h5::BIGINT - 4294967296 ELSE h5::BIGINT END) % 20) + 20) % 20 AS bucket
    FROM hashed
)
,
hist AS (
    SELECT row_id, histogram(bucket) AS h FROM bucketed GROUP BY row_id
), raw AS (
    SELECT docs.*, list_transform(range(20), lambda i: coalesce(hist.h[i], 0)::DOUBLE) AS raw_features
    FROM docs LEFT JOIN hist ON docs.row_id = hist.row_id
),
doc_freq AS (
    SELECT bucket, count(DISTINCT row_id) AS d FROM bucketed GROUP BY bucket
), m AS (
    SELECT count(*) AS m FROM book_reviews WHERE reviewText IS NOT NULL
), weights AS (
    SELECT b.range::INTEGER AS bucket, coalesce(doc_freq.d, 0) AS doc_freq, m.m AS num_docs,
           ln((m.m + 1) / (coalesce(doc_freq.d, 0) + 1)) AS idf
    FROM range(20) b LEFT JOIN doc_freq ON b.range = doc_freq.bucket CROSS JOIN m
), idf_list AS (
    SELECT list(idf ORDER BY bucket) AS idf FROM weights
)
SELECT row_id, asin, words, raw_features,
       list_transform(range(20), lambda i: raw_features[i + 1] * idf_list.idf[i + 1]) AS features
FROM raw CROSS JOIN idf_list
