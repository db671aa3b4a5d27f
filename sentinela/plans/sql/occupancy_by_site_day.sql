-- Mean head count per site and day: plain decimal readings truncated toward
-- zero, kept within 0-200, mean truncated.
WITH r AS (
    SELECT fk_upa,
        CASE WHEN regexp_full_match(substr(data_hora, 1, 19),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN TRY_CAST(replace(substr(data_hora, 1, 19), 'T', ' ') AS TIMESTAMP) END AS t,
        CAST(trunc(CASE WHEN regexp_full_match(valor, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                        THEN TRY_CAST(valor AS DECIMAL(38, 10)) END) AS BIGINT) AS v
    FROM readings WHERE fk_sensor = 1
)
SELECT fk_upa, CAST(t AS DATE) AS data, CAST(sum(v) // count(v) AS INTEGER) AS media_pessoas
FROM r WHERE t IS NOT NULL AND v BETWEEN 0 AND 200
GROUP BY 1, 2
