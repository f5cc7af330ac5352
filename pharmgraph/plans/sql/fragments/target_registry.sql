-- Target nodes keyed by the first 15 hex digits of md5('chembl:' || chembl_id).
target_reg AS (
  SELECT ('0x' || substr(md5('chembl:' || t.chembl_id), 1, 15))::BIGINT AS target_key,
         'chembl' AS source, t.chembl_id AS source_target_id, CAST(t.tid AS INTEGER) AS tid,
         t.pref_name, t.target_type, t.organism, CAST(t.tax_id AS INTEGER) AS tax_id,
         coalesce(tt.parent_type = 'PROTEIN', false) AS is_protein
  FROM targets t LEFT JOIN target_types tt ON t.target_type = tt.target_type
)
