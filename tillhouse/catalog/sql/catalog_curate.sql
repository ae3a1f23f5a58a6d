WITH {{line_documents}},
{{typed_products}},
{{curated_products}}
FROM curated
