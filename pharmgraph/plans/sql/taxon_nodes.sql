WITH cands AS (
  SELECT 'species' AS rank, species_tax_id AS tax_id, species_name AS name FROM species_info
  UNION ALL SELECT 'genus', genus_tax_id, genus_name FROM species_info
  UNION ALL SELECT 'family', family_tax_id, family_name FROM species_info
  UNION ALL SELECT 'kingdom', kingdom_tax_id, kingdom_name FROM species_info
  UNION ALL SELECT 'superkingdom', superkingdom_tax_id, superkingdom_name FROM species_info
)
SELECT rank, tax_id, min(name) AS name FROM cands
WHERE tax_id IS NOT NULL AND tax_id NOT IN ('', 'n.a.')
GROUP BY rank, tax_id
