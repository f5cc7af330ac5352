SELECT CAST(protein_class_id AS INTEGER) AS protein_class_id, CAST(parent_id AS INTEGER) AS parent_id
FROM protein_classification WHERE parent_id IS NOT NULL
