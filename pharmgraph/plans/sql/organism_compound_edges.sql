WITH {{chembl_staging}}, {{np_staging}}, {{registry}}, {{mapping}},
known AS (
  SELECT DISTINCT org_id FROM species_info WHERE org_id IS NOT NULL AND org_id NOT IN ('', 'n.a.')
)
SELECT DISTINCT r.org_id, cm.compound_key
FROM (SELECT np_id, unnest(org_ids) AS org_id FROM np_compounds) r
JOIN compound_mapping cm ON cm.source = 'np' AND cm.source_id = r.np_id
WHERE r.org_id IN (SELECT org_id FROM known)
