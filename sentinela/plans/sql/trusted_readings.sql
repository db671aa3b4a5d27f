-- Trusted long readings: comma to dot, keep digits and dots, read the number,
-- truncate head counts, apply the per-(sensor, unit) ranges.
WITH r AS (
    SELECT
        data_hora,
        fk_sensor,
        fk_unid_medida,
        fk_upa,
        TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(replace(valor, ',', '.'), '[^0-9.]', '', 'g'),
                                             '([0-9]+[.]?[0-9]*|[.][0-9]+)')
                      THEN regexp_replace(replace(valor, ',', '.'), '[^0-9.]', '', 'g') END AS DOUBLE) AS x
    FROM readings
),
v AS (
    SELECT data_hora, CASE WHEN fk_sensor = 1 THEN floor(x) ELSE x END AS valor,
           CAST(fk_sensor AS INTEGER) AS fk_sensor, CAST(fk_unid_medida AS INTEGER) AS fk_unid_medida,
           CAST(fk_upa AS INTEGER) AS fk_upa
    FROM r
)
SELECT * FROM v
WHERE valor IS NOT NULL
  AND NOT (fk_sensor = 1 AND valor NOT BETWEEN 0 AND 300)
  AND NOT (fk_sensor = 2 AND fk_unid_medida = 1 AND valor NOT BETWEEN 12 AND 37)
  AND NOT (fk_sensor = 2 AND fk_unid_medida = 2 AND valor NOT BETWEEN 10 AND 95)
  AND NOT (fk_sensor = 2 AND fk_unid_medida IS NULL AND valor NOT BETWEEN 12 AND 37)
