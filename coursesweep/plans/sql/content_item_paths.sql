-- Breadcrumb, depth, top ancestor and broken flag of every current item (walk stops before a repeat).
WITH RECURSIVE current_item AS (
    SELECT DISTINCT pk1, parent_pk1, crsmain_pk1, title FROM course_contents c
    WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
), walk(item, node, labels, visited) AS (
    SELECT pk1, pk1, []::VARCHAR[], [pk1] FROM current_item
    UNION ALL
    SELECT w.item, p.pk1,
           list_prepend(coalesce(replace(replace(p.title, 'VISTA_ORGANIZER_PAGES.label', 'Course Content'),
                                         'COURSE_DEFAULT.Content.CONTENT_LINK.label', 'Content'), ''), w.labels),
           list_append(w.visited, p.pk1)
    FROM walk w
    JOIN current_item n ON n.pk1 = w.node
    JOIN current_item p ON p.pk1 = n.parent_pk1
    WHERE NOT list_contains(w.visited, p.pk1)
), deepest AS (
    SELECT item, arg_max(node, len(visited)) AS top_pk1, arg_max(labels, len(visited)) AS labels,
           max(len(visited)) - 1 AS depth
    FROM walk GROUP BY item
)
SELECT ci.pk1 AS item_pk1, ci.crsmain_pk1 AS course_pk1, d.depth::INTEGER AS depth, d.top_pk1,
       array_to_string(d.labels, ' > ') AS path,
       (top.parent_pk1 IS NOT NULL) AS broken
FROM current_item ci
JOIN deepest d ON d.item = ci.pk1
JOIN current_item top ON top.pk1 = d.top_pk1
