WITH RECURSIVE {{sales}},
named AS (
    SELECT DISTINCT sku,
        translate(
            trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM product_snapshots
    WHERE sku IS NOT NULL
),
links AS (
    SELECT DISTINCT a.sku AS one, b.sku AS other
    FROM named a
    JOIN named b USING (name)
    WHERE name NOT IN ('', 'coming soon')
),
reached AS (
    SELECT sku, sku AS kin FROM named
    UNION
    SELECT sku, other FROM reached JOIN links ON one = kin
),
members AS (SELECT sku, min(kin) AS family_id FROM reached GROUP BY sku)
SELECT sku, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
    coalesce(sum(revenue) OVER (PARTITION BY family_id), 0)::DOUBLE AS family_revenue
FROM members
LEFT JOIN (SELECT sku, sum(total) AS revenue FROM sales GROUP BY sku) USING (sku)
