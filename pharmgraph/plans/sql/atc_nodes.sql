WITH cands AS (
  SELECT level1 AS atc_code, 1 AS atc_level, level1_description AS atc_name FROM atc_classification
  UNION ALL SELECT level2, 2, level2_description FROM atc_classification
  UNION ALL SELECT level3, 3, level3_description FROM atc_classification
  UNION ALL SELECT level4, 4, level4_description FROM atc_classification
  UNION ALL SELECT level5, 5, who_name FROM atc_classification
)
SELECT atc_code, atc_level, atc_name FROM (
  SELECT *, row_number() OVER (PARTITION BY atc_code ORDER BY atc_level, atc_name NULLS LAST) AS rn
  FROM cands WHERE atc_code IS NOT NULL
) WHERE rn = 1
