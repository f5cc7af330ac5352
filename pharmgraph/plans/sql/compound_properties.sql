WITH {{chembl_staging}}, {{np_staging}}, {{registry}},
lowest AS (
  SELECT f.standard_inchi_key AS k, min(f.molregno) AS molregno
  FROM chembl_fp f WHERE f.molregno IN (SELECT molregno FROM molecules)
  GROUP BY 1
)
SELECT c.compound_key,
       m.molecule_properties.mw_freebase AS mw_freebase, m.molecule_properties.full_mwt AS full_mwt,
       m.molecule_properties.alogp AS alogp, m.molecule_properties.hba AS hba, m.molecule_properties.hbd AS hbd,
       m.molecule_properties.psa AS psa, m.molecule_properties.rtb AS rtb,
       m.molecule_properties.aromatic_rings AS aromatic_rings, m.molecule_properties.heavy_atoms AS heavy_atoms,
       m.molecule_properties.num_ro5_violations AS num_ro5_violations,
       m.molecule_properties.qed_weighted AS qed_weighted, m.molecule_properties.np_likeness_score AS np_likeness_score
FROM compound c
LEFT JOIN lowest l ON l.k = c.compound_inchi_key
LEFT JOIN molecules m ON m.molregno = l.molregno
