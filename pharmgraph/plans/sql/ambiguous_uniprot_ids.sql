WITH protein AS (SELECT tid, c FROM (SELECT tid, unnest(components) AS c FROM targets) WHERE c.component_type = 'PROTEIN')
SELECT c.accession AS uniprot_id, count(DISTINCT tid) AS n_targets
FROM protein GROUP BY c.accession HAVING count(DISTINCT tid) > 1
