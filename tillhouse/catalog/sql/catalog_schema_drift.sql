WITH {{line_documents}},
objects AS (
    SELECT dt, doc, count(*) OVER (PARTITION BY dt) AS objects FROM docs WHERE doc IS NOT NULL
),
fields AS (
    SELECT dt, objects, field,
        CASE json_type(doc, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
            WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END AS json_type
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM objects)
)
SELECT dt, field, json_type, count(*) AS records, count(*) / max(objects) AS share,
    (field IN ('sku', 'regularPrice', 'salePrice') AND json_type = 'number')
        OR (field = 'name' AND json_type = 'string')
        OR (field = 'categoryPath' AND json_type = 'array') AS expected,
    min(dt) OVER (PARTITION BY field, json_type) AS first_seen
FROM fields
GROUP BY dt, field, json_type
