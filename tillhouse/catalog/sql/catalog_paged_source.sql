WITH {{pulls}},
docs AS (
    SELECT feed_id, dt, attempt, page, generate_subscripts(items, 1)::INT AS item_no, http_status,
        unnest(items) AS doc
    FROM pages
    WHERE http_status < 400
    UNION ALL
    SELECT feed_id, dt, attempt, page, 0, http_status, NULL
    FROM pages
    WHERE (http_status < 400 AND len(items) > 0) IS NOT TRUE
),
{{typed_products}}
SELECT * EXCLUDE (doc, category) FROM typed
