-- Null count of every visits column and the table's row count.
SELECT coluna, nulos, linhas FROM (UNPIVOT (
    SELECT
        count(*) FILTER (WHERE id_atendimento IS NULL) AS id_atendimento,
        count(*) FILTER (WHERE fk_pessoa IS NULL) AS fk_pessoa,
        count(*) FILTER (WHERE data IS NULL) AS data,
        count(*) FILTER (WHERE chegou IS NULL) AS chegou,
        count(*) FILTER (WHERE triagem_horario IS NULL) AS triagem_horario,
        count(*) FILTER (WHERE triagem_sala IS NULL) AS triagem_sala,
        count(*) FILTER (WHERE sala_de_espera IS NULL) AS sala_de_espera,
        count(*) FILTER (WHERE consultorio_horario IS NULL) AS consultorio_horario,
        count(*) FILTER (WHERE consultorio_sala IS NULL) AS consultorio_sala,
        count(*) FILTER (WHERE saida IS NULL) AS saida,
        count(*) FILTER (WHERE temperatura_paciente IS NULL) AS temperatura_paciente,
        count(*) FILTER (WHERE oximetria_paciente IS NULL) AS oximetria_paciente,
        count(*) FILTER (WHERE fk_upa IS NULL) AS fk_upa,
        count(*) AS linhas
    FROM visits
) ON COLUMNS(* EXCLUDE (linhas)) INTO NAME coluna VALUE nulos)
