-- Natural-product staging rows (without the vector): chosen InChI, repaired key, resolved against ChEMBL.
np_best AS (
  SELECT np_id, standard_inchi, inchi, chembl_id, standard_inchi_key,
         CASE WHEN standard_inchi IS NOT NULL AND standard_inchi NOT IN ('', 'NA', 'n.a.') THEN standard_inchi
              WHEN inchi IS NOT NULL AND inchi NOT IN ('', 'NA', 'n.a.') THEN inchi END AS np_inchi
  FROM np_compounds
),
np_kept AS (
  SELECT * FROM np_best WHERE np_inchi IS NOT NULL
),
known_keys AS (
  SELECT molecule_structures.standard_inchi AS inchi, min(molecule_structures.standard_inchi_key) AS inchi_key
  FROM molecules
  WHERE molecule_structures.standard_inchi IS NOT NULL AND molecule_structures.standard_inchi_key IS NOT NULL
  GROUP BY 1
),
np_keyed AS (
  SELECT b.*,
         CASE WHEN b.standard_inchi_key IS NOT NULL AND b.standard_inchi_key NOT IN ('', 'NA', 'n.a.')
              THEN b.standard_inchi_key ELSE k.inchi_key END AS np_inchi_key
  FROM np_kept b LEFT JOIN known_keys k ON b.np_inchi = k.inchi
),
np_fp AS (
  SELECT 'np' AS source, np_id,
         CASE WHEN chembl_id IN ('', 'NA') THEN NULL ELSE chembl_id END AS chembl_id,
         np_inchi, np_inchi_key
  FROM np_keyed
  WHERE np_inchi IN (SELECT standard_inchi FROM chembl_fp WHERE standard_inchi IS NOT NULL)
)
