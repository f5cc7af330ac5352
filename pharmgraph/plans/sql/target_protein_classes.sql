SELECT DISTINCT ('0x' || substr(md5('chembl:' || x.chembl_id), 1, 15))::BIGINT AS target_key,
       CAST(pc.protein_class_id AS INTEGER) AS protein_class_id,
       CAST(pc.class_level AS INTEGER) AS class_level, pc.pref_name
FROM (SELECT chembl_id, unnest(c.protein_class_ids) AS class_id
      FROM (SELECT chembl_id, unnest(components) AS c FROM targets)) x
JOIN protein_classification pc ON pc.protein_class_id = x.class_id
