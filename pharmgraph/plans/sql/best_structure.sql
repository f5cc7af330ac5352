WITH {{chembl_staging}}, {{np_staging}}
SELECT np_id, standard_inchi, inchi, chembl_id, standard_inchi_key, np_inchi FROM np_kept
