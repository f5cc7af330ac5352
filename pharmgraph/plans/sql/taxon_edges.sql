WITH pairs AS (
  SELECT 'organism_species' AS edge, org_id AS child_id, species_tax_id AS parent_id FROM species_info
  UNION ALL SELECT 'species_genus', species_tax_id, genus_tax_id FROM species_info
  UNION ALL SELECT 'genus_family', genus_tax_id, family_tax_id FROM species_info
  UNION ALL SELECT 'family_kingdom', family_tax_id, kingdom_tax_id FROM species_info
  UNION ALL SELECT 'kingdom_superkingdom', kingdom_tax_id, superkingdom_tax_id FROM species_info
)
SELECT DISTINCT edge, child_id, parent_id FROM pairs
WHERE child_id IS NOT NULL AND child_id NOT IN ('', 'n.a.')
  AND parent_id IS NOT NULL AND parent_id NOT IN ('', 'n.a.')
