-- Per patient and day: SpO2 (0-100) and body temperature (34-42) readings with
-- a valid wall time, their exact means rounded half up to one place.
WITH parsed AS (
    SELECT
        fk_paciente,
        fk_upa,
        fk_sensor,
        CASE WHEN regexp_full_match(substr(data_hora, 1, 19),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_CAST(replace(substr(data_hora, 1, 19), 'T', ' ') AS TIMESTAMP) END AS t,
        CASE WHEN regexp_full_match(valor, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(valor AS DECIMAL(38, 10)) END AS v
    FROM readings
    WHERE fk_sensor IN (3, 4)
),
kept AS (
    SELECT * FROM parsed
    WHERE t IS NOT NULL
      AND ((fk_sensor = 3 AND v BETWEEN 0 AND 100) OR (fk_sensor = 4 AND v BETWEEN 34 AND 42))
),
sums AS (
    SELECT
        fk_paciente,
        CAST(t AS DATE) AS dia,
        min(t) AS primeira_leitura,
        min(fk_upa) AS fk_upa,
        count(*) AS leituras,
        CAST(sum(CASE WHEN fk_sensor = 3 THEN v END) * 10000000000 AS HUGEINT) AS o_units,
        count(CASE WHEN fk_sensor = 3 THEN v END) AS o_n,
        CAST(sum(CASE WHEN fk_sensor = 4 THEN v END) * 10000000000 AS HUGEINT) AS t_units,
        count(CASE WHEN fk_sensor = 4 THEN v END) AS t_n
    FROM kept
    GROUP BY ALL
)
SELECT
    CAST(fk_paciente AS BIGINT) AS fk_paciente,
    dia,
    primeira_leitura,
    CAST(fk_upa AS INTEGER) AS fk_upa,
    leituras,
    CASE WHEN o_n > 0 THEN sign(o_units) * ((abs(o_units) * 20 + o_n * 10000000000)
         // (o_n * 20000000000)) / 10.0 END AS oximetria_media,
    CASE WHEN t_n > 0 THEN sign(t_units) * ((abs(t_units) * 20 + t_n * 10000000000)
         // (t_n * 20000000000)) / 10.0 END AS temperatura_media
FROM sums
