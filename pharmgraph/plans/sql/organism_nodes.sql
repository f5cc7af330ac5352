SELECT org_id, org_name, org_tax_id FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY org_name NULLS LAST, org_tax_id NULLS LAST) AS rn
  FROM species_info WHERE org_id IS NOT NULL AND org_id NOT IN ('', 'n.a.')
) WHERE rn = 1
