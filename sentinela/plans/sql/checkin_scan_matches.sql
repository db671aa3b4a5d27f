-- Per site: biometric scans, scans whose token matches a registered patient,
-- and the rest.  Tokens compare lower-cased with outer white space removed;
-- a blob that is not valid UTF-8 cannot equal a scanned token.
WITH tokens AS (
    SELECT DISTINCT lower(regexp_replace(TRY(decode(biometria)), '^\s+|\s+$', '', 'g')) AS token
    FROM patients WHERE biometria IS NOT NULL
),
scans AS (
    SELECT fk_upa, lower(regexp_replace(valor, '^\s+|\s+$', '', 'g')) AS token
    FROM readings WHERE fk_sensor = 5 AND valor IS NOT NULL
)
SELECT CAST(s.fk_upa AS INTEGER) AS fk_upa, count(*) AS escaneamentos,
       count(t.token) AS encontrados, count(*) - count(t.token) AS nao_encontrados
FROM scans s LEFT JOIN tokens t ON t.token = s.token
GROUP BY 1
