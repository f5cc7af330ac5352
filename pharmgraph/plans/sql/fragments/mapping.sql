-- Identifier crosswalk: ChEMBL rows (sub id = molregno) and natural-product rows (sub id = ChEMBL id).
mapping_chembl AS (
  SELECT compound_key, source, source_id, source_sub_id FROM (
    SELECT c.compound_key, 'chembl' AS source, f.chembl_id AS source_id,
           CAST(f.molregno AS VARCHAR) AS source_sub_id,
           row_number() OVER (PARTITION BY c.compound_key, f.chembl_id
                              ORDER BY CAST(f.molregno AS VARCHAR) NULLS LAST) AS rn
    FROM chembl_fp f JOIN compound c ON f.standard_inchi_key = c.compound_inchi_key
    WHERE f.chembl_id IS NOT NULL
  ) WHERE rn = 1
),
mapping_np AS (
  SELECT compound_key, source, source_id, source_sub_id FROM (
    SELECT c.compound_key, 'np' AS source, f.np_id AS source_id, f.chembl_id AS source_sub_id,
           row_number() OVER (PARTITION BY c.compound_key, f.np_id ORDER BY f.chembl_id NULLS LAST) AS rn
    FROM np_fp f JOIN compound c ON f.np_inchi_key = c.compound_inchi_key
  ) WHERE rn = 1
),
compound_mapping AS (
  SELECT * FROM mapping_chembl UNION ALL SELECT * FROM mapping_np
)
