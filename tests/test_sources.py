"""Tests for the raw line, CSV and email readers and for per-run datasets."""

import gzip
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.build import (
    at,
    index_by_key,
    read_files_recursively,
    january_date,
    records,
    values,
    write_lines,
)
from tests.settings import changed_settings
from ticketlake.plans import dimensions
from ticketlake.sources import raw
from ticketlake.sources.datasets import Dataset, IncompleteDatasetError, by_range
from ticketlake.sources.emails import read_emails
from ticketlake.sources.tables import create_local_df

NOTES = Dataset(
    "notes",
    "day date, ts timestamp, note string, run_id string",
    ("day",),
    ("ts",),
    by_range,
)


def notes(spark, *rows):
    return create_local_df(spark, "day date, ts timestamp, note string", rows)


def test_line_numbers_are_ordered_by_file_name_and_offset_across_splits(
    spark, tmp_path
):
    input_dir = tmp_path / "año 100%"
    contents = {
        name: [f"{name} {n}" if n % 7 else "" for n in range(size)]
        for name, size in [("a", 5), ("b", 900)]
    }
    for name, lines in contents.items():
        write_lines(input_dir / f"{name} file.jsonl", *lines)
    (input_dir / "c.jsonl.gz").write_bytes(gzip.compress(b"c 0\r\nc 1"))
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_by_number = index_by_key(
            raw.read_lines(spark, str(input_dir)), "line_no", "line"
        )
    assert [lines_by_number[number] for number in sorted(lines_by_number)] == [
        *contents["a"],
        *contents["b"],
        "c 0",
        "c 1",
    ]


def test_line_numbers_start_at_one_for_single_small_file(spark, tmp_path):
    lines = raw.read_lines(
        spark, write_lines(tmp_path / "in.jsonl", "x", "", "y"), january_date(5), "chat"
    )
    assert values(lines) == [
        (1, january_date(5), "chat", "x"),
        (2, january_date(5), "chat", ""),
        (3, january_date(5), "chat", "y"),
    ]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        raw.read_lines(spark, str(tmp_path / "absent.jsonl"))


def test_reads_weights_from_quoted_csv_with_byte_order_mark(spark, tmp_path):
    csv_path = write_lines(
        tmp_path / "weights.csv",
        '\N{BYTE ORDER MARK}"dane_department_code";"department_name";"dane_city_code";"city_name";"probability"',
        '"05";"El ""Norte""; alto";"05001";"Primera";"0.2"',
        '"05";"Norte";" 05001";"Segunda";"0.3"',
        '"11";"Sur";"11001";"Villa";"1.5"',
        '"11";"Sur";"11002";"Sin peso";"n/d"',
    )
    assert sorted(values(dimensions.read_city_shares(spark, csv_path))) == [
        ("05001", 'El "Norte"; alto', "Primera", 0.25),
        ("11001", "Sur", "Villa", 0.75),
    ]


def test_weights_csv_requires_all_columns_and_a_positive_weight(spark, tmp_path):
    header = "dane_department_code;department_name;dane_city_code;city_name"
    with pytest.raises(ValueError, match="lacks the columns probability"):
        dimensions.read_city_shares(spark, write_lines(tmp_path / "short.csv", header))
    zero_weight_path = write_lines(
        tmp_path / "zero.csv", f"{header};probability", "05;N;05001;V;0"
    )
    with pytest.raises(ValueError, match="positive weight"):
        dimensions.read_city_shares(spark, zero_weight_path)


def test_geo_dimension_export_normalizes_gazetteer_headers(spark, tmp_path):
    csv_path = write_lines(
        tmp_path / "gazetteer.csv",
        "LATITUD, Longitud ,Código  Departamento,codigo_municipio,Nombre Departamento,NOMBRE MUNICIPIO",
        '6.25,"-75,5",5,5001,Norte,"Peñón, El"',
        "1,1,5,5002,Norte, ",
    )
    dimensions.export_geo_dimension(spark, csv_path, str(tmp_path / "out"))
    [output_file] = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text(encoding="utf-8").splitlines() == [
        "region_name,department_name,city_name,dane_department_code,dane_city_code,latitude,longitude",
        'Andina,Norte,"Peñón, El",05,05001,6.25,',
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        dimensions.export_geo_dimension(spark, csv_path, str(tmp_path))


def test_reads_emails_from_json_lines(spark, tmp_path):
    # A synthetic email followed by a deliberately truncated JSON line.
    email = {
        "event_id": "e1",
        "email": {
            "from": "ana@correo.example",
            "to": ["a@oficina.example"],
            "body": "hola",
        },
    }
    valid, malformed = records(
        read_emails(
            spark, write_lines(tmp_path / "mail.jsonl", json.dumps(email), "{"), "json"
        )
    )
    assert valid["email"]["from_address"] == "ana@correo.example"
    assert valid["email"]["to_addresses"] == ["a@oficina.example"]
    assert malformed["event_id"] is malformed["email"] is None


def test_rerun_overwrites_all_own_partitions_and_preserves_other_runs(spark, tmp_path):
    root = str(tmp_path)
    NOTES.write(notes(spark, (january_date(1), at(1), "other run")), root, "b")
    NOTES.write(
        notes(
            spark, (january_date(1), at(1), "old"), (january_date(2), at(2), "stale")
        ),
        root,
        "a",
    )
    other_run_files = read_files_recursively(NOTES.path(root, "b"))
    with changed_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert (
            NOTES.write(
                notes(spark, (january_date(1), at(1), "new"), (None, None, "undated")),
                root,
                "a",
            )
            == 2
        )
    actual = index_by_key(NOTES.read(spark, root, "a"), "note", "day", "run_id")
    assert actual == {"new": (january_date(1), "a"), "undated": (None, "a")}
    assert read_files_recursively(NOTES.path(root, "b")) == other_run_files
    assert list(NOTES.complete_runs(spark, root)) == ["a", "b"]


def test_json_output_preserves_null_fields_and_microseconds(spark, tmp_path):
    timestamp = at(1).replace(microsecond=123_456)
    NOTES.write(
        notes(spark, (january_date(1), timestamp, None)), str(tmp_path), "a", "json"
    )
    [output_file] = tmp_path.rglob("part-*.json")
    assert json.loads(output_file.read_text()) == {
        "ts": "2026-01-01T00:00:00.123456Z",
        "note": None,
        "run_id": "a",
    }
    assert values(NOTES.read(spark, str(tmp_path), "a")) == [
        (january_date(1), timestamp, None, "a")
    ]


def test_missing_ok_allows_missing_but_not_incomplete_dataset(spark, tmp_path):
    root = str(tmp_path)
    assert NOTES.read(spark, root, "a", missing_ok=True).isEmpty()
    with pytest.raises(FileNotFoundError):
        NOTES.read(spark, root, "a")
    notes(spark, (january_date(1), at(1), "no marker")).write.parquet(
        NOTES.path(root, "a")
    )
    with pytest.raises(IncompleteDatasetError):
        NOTES.read(spark, root, "a", missing_ok=True)


def test_failed_rerun_leaves_dataset_incomplete(spark, tmp_path):
    root = str(tmp_path)
    df = notes(spark, (january_date(1), at(1), "x")).repartition(2)
    NOTES.write(df, root, "a")
    with pytest.raises(PySparkException):
        replace(NOTES, spread=None).write(
            df.withColumn("note", F.raise_error("note").cast("string")), root, "a"
        )
    with pytest.raises(IncompleteDatasetError):
        NOTES.read(spark, root, "a", missing_ok=True)


@pytest.mark.parametrize("run_id", ["", "..", "a/../..", "*", "a b"])
def test_rejects_path_unsafe_run_id(spark, tmp_path, run_id):
    with pytest.raises(ValueError, match="run id"):
        NOTES.write(notes(spark), str(tmp_path), run_id)
    assert not any(Path(tmp_path).iterdir())
