-- Trusted readings pivoted to one row per (wall time, site).
SELECT
    CASE WHEN regexp_full_match(substr(data_hora, 1, 19),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(substr(data_hora, 1, 19), 'T', ' ') AS TIMESTAMP) END AS data_hora,
    fk_upa,
    min(CASE WHEN fk_sensor = 1 THEN valor END) AS qtd_pessoas,
    min(CASE WHEN fk_sensor = 2 AND fk_unid_medida = 1 THEN valor END) AS temperatura_ambiente,
    min(CASE WHEN fk_sensor = 2 AND fk_unid_medida = 2 THEN valor END) AS umidade
FROM {{trusted_readings}}
GROUP BY 1, 2
