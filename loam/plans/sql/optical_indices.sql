-- Cloud-masked optical pixels (QA60 bits 10 and 11) with NDVI, NDWI, NBR and MSI.
WITH p AS (
    SELECT DISTINCT * FROM optical_pixels
), m AS (
    SELECT scene_id, px, py, coalesce((QA60 & 3072) <> 0, false) AS masked,
           B2, B3, B4, B8, B11, B12 FROM p
), b AS (
    SELECT scene_id, px, py, masked,
           CASE WHEN NOT masked THEN B2 END AS B2, CASE WHEN NOT masked THEN B3 END AS B3,
           CASE WHEN NOT masked THEN B4 END AS B4, CASE WHEN NOT masked THEN B8 END AS B8,
           CASE WHEN NOT masked THEN B11 END AS B11, CASE WHEN NOT masked THEN B12 END AS B12
    FROM m
)
SELECT *,
    CASE WHEN B8 >= 0 AND B4 >= 0 AND B8 + B4 <> 0 THEN (B8 - B4)::DOUBLE / (B8 + B4) END AS NDVI,
    CASE WHEN B3 >= 0 AND B8 >= 0 AND B3 + B8 <> 0 THEN (B3 - B8)::DOUBLE / (B3 + B8) END AS NDWI,
    CASE WHEN B8 >= 0 AND B12 >= 0 AND B8 + B12 <> 0 THEN (B8 - B12)::DOUBLE / (B8 + B12) END AS NBR,
    CASE WHEN B11 >= 0 AND B8 > 0 THEN B11::DOUBLE / B8 END AS MSI
FROM b
