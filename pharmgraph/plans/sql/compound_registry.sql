WITH {{chembl_staging}}, {{np_staging}}, {{registry}}
SELECT compound_key, compound_inchi, compound_inchi_key FROM compound
