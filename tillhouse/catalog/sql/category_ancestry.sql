WITH RECURSIVE {{line_documents}},
{{typed_products}},
links AS (
    SELECT DISTINCT category_path[place] AS parent, category_path[place + 1] AS child
    FROM (SELECT *, generate_subscripts(category_path, 1) AS place FROM typed)
    WHERE parent IS NOT NULL AND child IS NOT NULL
),
walks AS (
    SELECT parent AS ancestor, child AS descendant, 1 AS distance FROM links
    UNION
    SELECT ancestor, child, distance + 1
    FROM walks
    JOIN links ON parent = descendant
    WHERE distance < (SELECT count(DISTINCT child) FROM links)
),
pairs AS (SELECT ancestor, descendant, min(distance) AS distance FROM walks GROUP BY ALL)
SELECT *,
    EXISTS (FROM pairs b WHERE b.ancestor = p.descendant AND b.descendant = p.ancestor) AS in_cycle
FROM pairs p
