-- The distinct logged pages, and every pull walked through pages 1 to 50.
pages AS (
    SELECT *,
        CASE WHEN json_type(page_doc, '$.products') = 'ARRAY'
            THEN json_extract(page_doc, '$.products[*]') ELSE [] END AS items
    FROM (
        SELECT DISTINCT feed_id, dt, attempt, page, http_status,
            CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS page_doc
        FROM catalog_responses
    )
),
walked AS (
    SELECT feed_id, dt, attempt, page,
        CASE
            WHEN items IS NULL THEN 'missing_page'
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN page_doc IS NULL THEN 'bad_body'
            WHEN len(items) = 0 THEN 'empty_page'
            WHEN page >= try_cast(page_doc ->> '$.totalPages' AS DOUBLE) THEN 'total_reached'
            WHEN page = 50 THEN 'page_cap'
        END AS reason
    FROM (
        SELECT *, unnest(range(1, 51))::INT AS page
        FROM (SELECT DISTINCT feed_id, dt, attempt FROM pages)
    )
    LEFT JOIN pages USING (feed_id, dt, attempt, page)
),
stops AS (
    SELECT feed_id, dt, attempt, min(page) AS stop_page, arg_min(reason, page) AS stop_reason,
        CASE
            WHEN stop_reason IN ('total_reached', 'page_cap') THEN stop_page
            WHEN stop_reason IN ('http_error', 'empty_page') THEN stop_page - 1
            ELSE 0
        END AS pages_kept
    FROM walked
    WHERE reason IS NOT NULL
    GROUP BY feed_id, dt, attempt
),
pulls AS (
    SELECT stops.*,
        sum(if(page BETWEEN 1 AND pages_kept, len(items), 0))::BIGINT AS products_kept,
        count(*) AS pages_logged
    FROM stops
    JOIN pages USING (feed_id, dt, attempt)
    GROUP BY ALL
)
