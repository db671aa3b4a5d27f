"""Text files read in blocks give the rows of the same files read whole; all rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from sentinela.plans import public_health, raw_zone

FILES = "caminho string, conteudo binary"


def _folder(files: dict[str, bytes]) -> str:
    folder = tempfile.mkdtemp(prefix="run-text-")
    for name, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    return folder


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of 1000 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_large_files_are_read_in_parallel(spark, small_blocks):
    """Two layouts, both line ends, a header that comes again as a line, quotes, short and long lines."""
    header = "data_hora,Valor,fk_sensor,fk_upa"
    lines = [f'2026-02-01T10:00:{i % 60:02},"{i},5",2,{i % 9}' for i in range(400)]
    lines[200:200] = [header, "", "cut,line", "a\rb,null, 3 ,"]
    old = "FK_UPA;FK_SENSOR;VALOR;DATA_HORA\r\n" + "".join(f"{i};4;36,5°C;NULL\r\n" for i in range(300)) + "7;4;x;y;z"
    files = {
        "sensores/a.csv": "\n".join([header, *lines]).encode(),
        "sensores/b.csv": b"valor,fk_upa\n1,2\n",
        "sensores/only_header.csv": b"valor,fk_upa",
        "sensores_antigos/c.csv": old.encode("latin-1"),
    }
    folder = _folder(files)
    whole = raw_zone.load_sensor_files(spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], FILES))
    blocks = raw_zone.load_sensor_folder(spark, folder)
    assert spark.read.text(f"{folder}/sensores/a.csv").rdd.getNumPartitions() > 5
    for want, got in zip(whole, blocks, strict=True):
        rows = [(r[0].split(folder + "/")[1], *r[1:]) for r in got.collect()]
        assert sorted(rows, key=str) == sorted(map(tuple, want.collect()), key=str)
    assert blocks[0].count() == 703 and blocks[1].count() == 2


def test_flu_symptoms_from_text(spark, small):
    text = (
        "municipio;idade;sexo;sintomas;outrosSintomas;dataNotificacao\n"
        "São Paulo;31;Feminino;\"Febre; alta, Tosse\";null;2022-01-05T03:00:00.000Z\n"
        "SÃO PAULO;null;Masculino;Tosse;;05/01/2022\n"
        "Santos;40;Masculino;Tosse;;05/01/2022\n"
        "sao paulo;7;null;Outros;Dor e coriza.;05/01/2022\n"
    )
    rows = public_health.flu_symptoms_job(spark, small, _folder({"gripe/a.csv": text.encode()}) + "/gripe").collect()
    found = sorted((r.idade, r.sexo, r.sintoma, str(r.data_notificacao)) for r in rows if r.sexo)
    assert found == [(31, "Feminino", "FEBRE; ALTA", "2022-01-05"), (31, "Feminino", "TOSSE", "2022-01-05")]
    assert sorted(r.sintoma for r in rows if r.sexo is None) == ["CORIZA", "DOR"]


def test_fever_cases_and_public_visits_from_latin_text(spark, small):
    head = "ID;UF_LPI;MUN_LPI;SEXO;IDADE;DT_IS;ANO_IS;OBITO;DT_OBITO\r\n"
    cases = "1;SP;Mairiporã;M;30;01/02/2018;2018;NÃO;\r\n2;SP;Atibaia;F;50;01/02/2018;2018;SIM;\r\n3;SP;;F;50;01/02/2018;2018;SIM;x\r\n"
    visits = "sexo;tipo_de_unidade;descricao_do_procedimento;data_do_atendimento\nF;UPA;Acolhimento com classificação de risco;01/02/2020 10:11:12\nM;UBS;x;y\n"
    folder = _folder({"febre.csv": (head + cases).encode("latin-1"), "atendimentos.csv": visits.encode("latin-1")})
    rows = public_health.yellow_fever_cases_job(spark, small, f"{folder}/febre.csv").collect()
    assert [tuple(r) for r in rows] == [(1, "SP", "MAIRIPORA", "M", 30, "01/02/2018", 2018, "NAO", None)]
    (row,) = public_health.public_visits_clean_job(spark, small, f"{folder}/atendimentos.csv").collect()
    assert (row.SEXO, row.TIPO_PROCEDIMENTO, row.DATA_ISO, row.NACIONALIDADE) == ("F", "ACOLHIMENTO", "2020-02-01T10:11:12", None)
