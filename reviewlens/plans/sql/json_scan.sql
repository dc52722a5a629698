-- Metadata lines that are standard JSON objects with fields of the declared types.
WITH lines AS (
    SELECT line_no, line FROM meta_lines
    WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]*') AND json_valid(line) AND json_type(line) = 'OBJECT'
), typed AS (
    SELECT line_no, line,
           coalesce(json_type(line, '$.asin'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(line, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(line, '$.brand'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(line, '$.description'), 'NULL') IN ('VARCHAR', 'NULL')
           AND coalesce(json_type(line, '$.imUrl'), 'NULL') IN ('VARCHAR', 'NULL') AS strings_ok,
           coalesce(json_type(line, '$.price'), 'NULL') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
               AND NOT coalesce(isnan(json_extract(line, '$.price')::DOUBLE) OR isinf(json_extract(line, '$.price')::DOUBLE), false) AS price_ok,
           CASE coalesce(json_type(line, '$.categories'), 'NULL')
               WHEN 'NULL' THEN true
               WHEN 'ARRAY' THEN coalesce(list_bool_and(list_transform(json_type(line, '$.categories[*]'), lambda t: t IN ('ARRAY', 'NULL'))), true)
                                 AND coalesce(list_bool_and(list_transform(json_type(line, '$.categories[*][*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)
               ELSE false END AS categories_ok,
           CASE coalesce(json_type(line, '$.related'), 'NULL')
               WHEN 'NULL' THEN true
               WHEN 'OBJECT' THEN coalesce(json_type(line, '$.related.also_bought'), 'NULL') IN ('ARRAY', 'NULL')
                   AND coalesce(list_bool_and(list_transform(json_type(line, '$.related.also_bought[*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)
                   AND coalesce(json_type(line, '$.related.also_viewed'), 'NULL') IN ('ARRAY', 'NULL')
                   AND coalesce(list_bool_and(list_transform(json_type(line, '$.related.also_viewed[*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)
                   AND coalesce(json_type(line, '$.related.bought_together'), 'NULL') IN ('ARRAY', 'NULL')
                   AND coalesce(list_bool_and(list_transform(json_type(line, '$.related.bought_together[*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)
                   AND coalesce(json_type(line, '$.related.buy_after_viewing'), 'NULL') IN ('ARRAY', 'NULL')
                   AND coalesce(list_bool_and(list_transform(json_type(line, '$.related.buy_after_viewing[*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)
               ELSE false END AS related_ok,
           CASE coalesce(json_type(line, '$.salesRank'), 'NULL')
               WHEN 'NULL' THEN true
               WHEN 'OBJECT' THEN coalesce(list_bool_and(list_transform(json_type(line, '$.salesRank.*'), lambda t: t IN ('UBIGINT', 'BIGINT', 'NULL'))), true)
                                  AND coalesce(list_bool_and(list_transform(json_extract_string(line, '$.salesRank.*'), lambda v: v IS NULL OR TRY_CAST(v AS BIGINT) IS NOT NULL)), true)
               ELSE false END AS ranks_ok
    FROM lines
), good AS (
    SELECT line_no, json_transform(line, '{"asin": "VARCHAR", "title": "VARCHAR", "price": "DOUBLE", "brand": "VARCHAR",
        "description": "VARCHAR", "imUrl": "VARCHAR", "categories": "VARCHAR[][]",
        "related": {"also_bought": "VARCHAR[]", "also_viewed": "VARCHAR[]", "bought_together": "VARCHAR[]", "buy_after_viewing": "VARCHAR[]"},
        "salesRank": "MAP(VARCHAR, BIGINT)"}') AS p
    FROM typed
    WHERE strings_ok AND price_ok AND categories_ok AND related_ok AND ranks_ok
)
SELECT line_no, p.asin, p.title, p.price, p.brand, p.description, p.imUrl, p.categories, p.related, p.salesRank FROM good
