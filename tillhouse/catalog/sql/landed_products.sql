-- The landed products without their JSON text, which has more than one right spelling.
WITH {{pulls}},
{{landed_documents}},
{{typed_products}}
SELECT feed_id, dt, line_no, sku, name FROM typed
