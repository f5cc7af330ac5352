SELECT 'molecules' AS table_name, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM molecules
UNION ALL SELECT 'compound_records' AS table_name, count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns FROM compound_records
UNION ALL SELECT 'drug_mechanism' AS table_name, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM drug_mechanism
UNION ALL SELECT 'metabolism' AS table_name, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM metabolism
UNION ALL SELECT 'drug_xml' AS table_name, count(*) AS n_rows, CAST(2 AS INTEGER) AS n_columns FROM drug_xml
UNION ALL SELECT 'np_compounds' AS table_name, count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns FROM np_compounds
UNION ALL SELECT 'np_activities' AS table_name, count(*) AS n_rows, CAST(11 AS INTEGER) AS n_columns FROM np_activities
UNION ALL SELECT 'targets' AS table_name, count(*) AS n_rows, CAST(9 AS INTEGER) AS n_columns FROM targets
UNION ALL SELECT 'target_types' AS table_name, count(*) AS n_rows, CAST(3 AS INTEGER) AS n_columns FROM target_types
UNION ALL SELECT 'protein_classification' AS table_name, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_columns FROM protein_classification
UNION ALL SELECT 'atc_classification' AS table_name, count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns FROM atc_classification
UNION ALL SELECT 'species_info' AS table_name, count(*) AS n_rows, CAST(13 AS INTEGER) AS n_columns FROM species_info
