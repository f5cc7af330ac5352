WITH {{target_registry}},
rel AS (SELECT tid, unnest(relations) AS r FROM targets),
oriented AS (
  SELECT CASE WHEN r.relationship = 'SUBSET OF' THEN tid ELSE r.related_tid END AS child,
         CASE WHEN r.relationship = 'SUBSET OF' THEN r.related_tid ELSE tid END AS parent
  FROM rel WHERE r.relationship IN ('SUBSET OF', 'SUPERSET OF')
)
SELECT DISTINCT c.target_key AS child_target_key, p.target_key AS parent_target_key
FROM oriented o JOIN target_reg c ON o.child = c.tid JOIN target_reg p ON o.parent = p.tid
WHERE c.target_key <> p.target_key
