-- The products of each feed and day's highest attempt that has any.
docs AS (
    SELECT feed_id, dt, doc,
        row_number() OVER (PARTITION BY feed_id, dt ORDER BY page, item_no) AS line_no
    FROM (
        SELECT feed_id, dt, page, unnest(items) AS doc, generate_subscripts(items, 1) AS item_no
        FROM pages
        JOIN (
            FROM pulls WHERE products_kept > 0
            QUALIFY attempt = max(attempt) OVER (PARTITION BY feed_id, dt)
        ) USING (feed_id, dt, attempt)
        WHERE page BETWEEN 1 AND pages_kept
    )
)
