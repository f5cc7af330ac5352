-- Canonical compounds: one per key, ChEMBL InChI first, then the smallest InChI.
compound_cands AS (
  SELECT DISTINCT standard_inchi AS inchi, standard_inchi_key AS inchi_key, 0 AS src
  FROM chembl_fp WHERE standard_inchi_key IS NOT NULL
  UNION ALL
  SELECT DISTINCT np_inchi, np_inchi_key, 1 FROM np_fp WHERE np_inchi_key IS NOT NULL
),
compound AS (
  SELECT 'CMP_' || inchi_key AS compound_key, inchi AS compound_inchi, inchi_key AS compound_inchi_key
  FROM (
    SELECT *, row_number() OVER (PARTITION BY inchi_key ORDER BY src, inchi NULLS LAST) AS rn
    FROM compound_cands
  ) WHERE rn = 1
)
