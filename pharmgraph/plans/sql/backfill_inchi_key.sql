WITH {{chembl_staging}}, {{np_staging}}
SELECT np_id, np_inchi, np_inchi_key FROM np_keyed
