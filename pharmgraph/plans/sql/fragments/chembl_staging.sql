-- ChEMBL staging rows (without the vector): molecules whose molfile is a readable V2000 block.
mol_lines AS (
  SELECT molregno, chembl_id,
         molecule_structures.standard_inchi AS standard_inchi,
         molecule_structures.standard_inchi_key AS standard_inchi_key,
         string_split_regex(molecule_structures.molfile, '\r?\n') AS ls
  FROM molecules
  WHERE molecule_structures.molfile IS NOT NULL
),
mol_head AS (
  SELECT *,
         TRY_CAST(trim(substr(ls[4], 1, 3)) AS INTEGER) AS na,
         TRY_CAST(trim(substr(ls[4], 4, 3)) AS INTEGER) AS nb
  FROM mol_lines
  WHERE len(ls) >= 4 AND contains(ls[4], 'V2000')
),
chembl_fp AS (
  SELECT 'chembl' AS source, molregno, standard_inchi, standard_inchi_key, chembl_id
  FROM mol_head
  WHERE na >= 0 AND nb >= 0 AND len(ls) >= na + nb + 5
    AND len(list_filter(ls[5:4 + na], lambda l: length(trim(substr(l, 32, 3))) = 0)) = 0
    AND len(list_filter(ls[5 + na:4 + na + nb], lambda l: NOT coalesce(
          TRY_CAST(trim(substr(l, 1, 3)) AS INTEGER) BETWEEN 1 AND na
          AND TRY_CAST(trim(substr(l, 4, 3)) AS INTEGER) BETWEEN 1 AND na
          AND TRY_CAST(trim(substr(l, 7, 3)) AS INTEGER) BETWEEN 1 AND 4, false))) = 0
    AND len(list_filter(ls[5 + na + nb:], lambda l: rtrim(l) = 'M  END')) > 0
)
