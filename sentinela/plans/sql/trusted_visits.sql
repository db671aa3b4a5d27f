-- Trusted visits: clock times on the visit date, global arrival order, last
-- valid site id, and the median of the last three valid vitals before a row.
WITH anchored AS (
    SELECT *,
        CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data || ' ' ||
            CASE WHEN regexp_full_match(chegou, '[0-9]{2}:[0-9]{2}') THEN chegou || ':00'
                 WHEN regexp_full_match(chegou, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN chegou END AS TIMESTAMP) END AS t_chegou,
        CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data || ' ' ||
            CASE WHEN regexp_full_match(triagem_horario, '[0-9]{2}:[0-9]{2}') THEN triagem_horario || ':00'
                 WHEN regexp_full_match(triagem_horario, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN triagem_horario END AS TIMESTAMP) END AS t_triagem,
        CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data || ' ' ||
            CASE WHEN regexp_full_match(sala_de_espera, '[0-9]{2}:[0-9]{2}') THEN sala_de_espera || ':00'
                 WHEN regexp_full_match(sala_de_espera, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN sala_de_espera END AS TIMESTAMP) END AS t_espera,
        CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data || ' ' ||
            CASE WHEN regexp_full_match(consultorio_horario, '[0-9]{2}:[0-9]{2}') THEN consultorio_horario || ':00'
                 WHEN regexp_full_match(consultorio_horario, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN consultorio_horario END AS TIMESTAMP) END AS t_consultorio,
        CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(data || ' ' ||
            CASE WHEN regexp_full_match(saida, '[0-9]{2}:[0-9]{2}') THEN saida || ':00'
                 WHEN regexp_full_match(saida, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN saida END AS TIMESTAMP) END AS t_saida
    FROM visits
),
ordered AS (
    SELECT *, coalesce(t_chegou, t_triagem) AS t,
        row_number() OVER (ORDER BY coalesce(t_chegou, t_triagem) ASC NULLS FIRST, id_atendimento) AS seq,
        CASE WHEN fk_upa BETWEEN 1 AND 34 THEN fk_upa END AS ok_upa,
        CASE WHEN temperatura_paciente BETWEEN 35 AND 42 THEN temperatura_paciente END AS ok_temp,
        CASE WHEN oximetria_paciente BETWEEN 70 AND 100 THEN oximetria_paciente END AS ok_oxi
    FROM anchored
),
numbered AS (
    SELECT *,
        count(ok_temp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_temp,
        count(ok_oxi) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_oxi,
        last_value(ok_upa IGNORE NULLS) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_upa
    FROM ordered
),
temps AS (SELECT row_number() OVER (ORDER BY seq) AS k, ok_temp AS v FROM ordered WHERE ok_temp IS NOT NULL),
oxis AS (SELECT row_number() OVER (ORDER BY seq) AS k, ok_oxi AS v FROM ordered WHERE ok_oxi IS NOT NULL),
repaired AS (
    SELECT n.*,
        coalesce(n.ok_temp, CASE WHEN n.n_temp >= 3 THEN
            (SELECT list_sort(list(v))[2] FROM temps WHERE k BETWEEN n.n_temp - 2 AND n.n_temp) END) AS temp_r,
        coalesce(n.ok_oxi, CASE WHEN n.n_oxi >= 3 THEN
            (SELECT list_sort(list(v))[2] FROM oxis WHERE k BETWEEN n.n_oxi - 2 AND n.n_oxi) END) AS oxi_r
    FROM numbered n
)
SELECT
    strftime(t, '%Y-%m-%dT%H:%M:%S') AS data_hora,
    CAST(id_atendimento AS BIGINT) AS id_atendimento,
    CAST(fk_pessoa AS BIGINT) AS fk_paciente,
    strftime(t_triagem, '%Y-%m-%dT%H:%M:%S') AS triagem_horario,
    triagem_sala,
    strftime(t_espera, '%Y-%m-%dT%H:%M:%S') AS sala_de_espera,
    strftime(t_consultorio, '%Y-%m-%dT%H:%M:%S') AS consultorio_horario,
    consultorio_sala,
    strftime(t_saida, '%Y-%m-%dT%H:%M:%S') AS saida,
    CAST(temp_r AS DOUBLE) AS temperatura_paciente,
    CAST(oxi_r AS DOUBLE) AS oximetria_paciente,
    CAST(coalesce(ok_upa, prev_upa) AS INTEGER) AS fk_upa
FROM repaired
