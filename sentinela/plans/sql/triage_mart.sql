-- Triage mart: patient-day means, first matching class in priority order,
-- arrival clock time, and patient and site names by left join.
WITH d AS {{vital_patient_days}}
SELECT
    d.fk_paciente,
    p.nome,
    d.dia,
    d.oximetria_media,
    d.temperatura_media,
    CASE
        WHEN o < 87 THEN 'Emergência - Oxigenação Crítica'
        WHEN tm > 39.5 THEN 'Emergência - Febre Hipertermia'
        WHEN tm <= 35 AND o >= 87 AND o < 90 THEN 'Alerta - Hipotermia e Hipoxemia'
        WHEN tm > 38.5 AND o BETWEEN 87 AND 91 THEN 'Alerta - Febre Alta e Oxigenação Reduzida'
        WHEN tm > 38 AND o BETWEEN 87 AND 91 THEN 'Atenção - Febre e Oximetria Reduzida'
        WHEN tm > 38 THEN 'Atenção - Febre'
        WHEN o BETWEEN 87 AND 91 THEN 'Atenção - Oxigenação Baixa'
        WHEN tm < 35.5 THEN 'Atenção - Temperatura Baixa'
        ELSE 'Normal - Sem Alertas'
    END AS classificacao,
    CASE
        WHEN o < 87 THEN '#8B0000'
        WHEN tm > 39.5 THEN '#DC143C'
        WHEN tm <= 35 AND o >= 87 AND o < 90 THEN '#FF4500'
        WHEN tm > 38.5 AND o BETWEEN 87 AND 91 THEN '#FF8C00'
        WHEN tm > 38 AND o BETWEEN 87 AND 91 THEN '#FFA500'
        WHEN tm > 38 THEN '#FFD700'
        WHEN o BETWEEN 87 AND 91 THEN '#32CD32'
        WHEN tm < 35.5 THEN '#4169E1'
        ELSE '#008000'
    END AS cor,
    strftime(d.primeira_leitura, '%H:%M:%S') AS hora_chegada,
    d.fk_upa,
    s.nome AS nome_upa
FROM (SELECT *, oximetria_media AS o, temperatura_media AS tm FROM d) d
LEFT JOIN patients p ON p.id_paciente = d.fk_paciente
LEFT JOIN sites s ON s.id_upa = d.fk_upa
