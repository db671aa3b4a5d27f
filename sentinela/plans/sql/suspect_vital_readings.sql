-- SpO2 (0-100) and body temperature (34-42) readings that are missing or
-- outside the range; the lower bound itself is listed.
WITH r AS (
    SELECT fk_sensor, data_hora, valor, CAST(fk_paciente AS BIGINT) AS fk_paciente, fk_upa,
        CASE WHEN regexp_full_match(valor, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(valor AS DECIMAL(38, 10)) END AS v
    FROM readings WHERE fk_sensor IN (3, 4)
)
SELECT fk_sensor, data_hora, valor, fk_paciente, fk_upa,
    CASE WHEN v IS NULL THEN 'nulo' ELSE 'fora_da_faixa' END AS motivo
FROM r
WHERE v IS NULL
   OR (fk_sensor = 3 AND (v <= 0 OR v > 100))
   OR (fk_sensor = 4 AND (v <= 34 OR v > 42))
