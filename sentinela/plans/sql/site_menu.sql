-- Sites with a non-zero id and a non-blank name, name trimmed.
SELECT CAST(id_upa AS INTEGER) AS id_upa, regexp_replace(nome, '^\s+|\s+$', '', 'g') AS nome
FROM sites
WHERE id_upa IS NOT NULL AND id_upa <> 0 AND regexp_replace(nome, '^\s+|\s+$', '', 'g') <> ''
