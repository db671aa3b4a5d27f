-- Rows per sensor before and after the trusted-readings cleaning.
WITH before AS (SELECT CAST(fk_sensor AS INTEGER) AS fk_sensor, count(*) AS n FROM readings GROUP BY 1),
after AS (SELECT fk_sensor, count(*) AS n FROM {{trusted_readings}} GROUP BY 1)
SELECT b.fk_sensor, b.n AS linhas_entrada, coalesce(a.n, 0) AS linhas_saida,
       b.n - coalesce(a.n, 0) AS linhas_removidas
FROM before b LEFT JOIN after a ON a.fk_sensor IS NOT DISTINCT FROM b.fk_sensor
