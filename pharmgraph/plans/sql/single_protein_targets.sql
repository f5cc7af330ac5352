WITH protein AS (SELECT tid, c FROM (SELECT tid, unnest(components) AS c FROM targets) WHERE c.component_type = 'PROTEIN'), single AS (
  SELECT DISTINCT c.accession AS uniprot_id, CAST(tid AS INTEGER) AS tid, c.organism, CAST(c.tax_id AS INTEGER) AS tax_id
  FROM protein
  WHERE tid IN (SELECT tid FROM protein GROUP BY tid HAVING count(DISTINCT c.component_id) = 1)
)
SELECT * FROM single
