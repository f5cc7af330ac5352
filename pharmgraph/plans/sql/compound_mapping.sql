WITH {{chembl_staging}}, {{np_staging}}, {{registry}}, {{mapping}}
SELECT * FROM compound_mapping
