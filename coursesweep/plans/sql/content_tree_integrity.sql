-- Per course: items, folders, deepest walk, dangling and foreign parents, items whose walk repeats.
WITH RECURSIVE current_item AS (
    SELECT DISTINCT pk1, parent_pk1, crsmain_pk1, cnthndlr_handle FROM course_contents c
    WHERE c.dtmodified = (SELECT max(c2.dtmodified) FROM course_contents c2 WHERE c2.pk1 = c.pk1)
), walk(item, node, visited, repeats) AS (
    SELECT pk1, pk1, [pk1], false FROM current_item
    UNION ALL
    SELECT w.item, p.pk1, list_append(w.visited, p.pk1), list_contains(w.visited, p.pk1)
    FROM walk w
    JOIN current_item n ON n.pk1 = w.node
    JOIN current_item p ON p.pk1 = n.parent_pk1
    WHERE NOT w.repeats
), per_item AS (
    SELECT item, max(len(visited)) FILTER (WHERE NOT repeats) - 1 AS depth, bool_or(repeats) AS in_cycle
    FROM walk GROUP BY item
)
SELECT ci.crsmain_pk1 AS course_pk1,
       count(*) AS items,
       count(*) FILTER (WHERE ci.cnthndlr_handle = 'resource/x-bb-folder') AS folders,
       max(pi.depth)::INTEGER AS max_depth,
       count(*) FILTER (WHERE ci.parent_pk1 IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM current_item p WHERE p.pk1 = ci.parent_pk1)) AS dangling,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM current_item p WHERE p.pk1 = ci.parent_pk1
                                      AND p.crsmain_pk1 <> ci.crsmain_pk1)) AS foreign_parent,
       count(*) FILTER (WHERE pi.in_cycle) AS in_cycle
FROM current_item ci JOIN per_item pi ON pi.item = ci.pk1
GROUP BY ci.crsmain_pk1
