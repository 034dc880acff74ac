"""End-to-end CLI tests, from raw file ingestion to dashboard reports."""

import json

import pytest

from tests.build import created, moved, write_lines
from ticketlake import cli
from ticketlake.plans import reports

SAMPLE_EVENTS = (
    created(
        "e1",
        "t1",
        geo_region="Norte",
        dane_city_code="05001",
        closed_at="2025-01-01T00:00:00Z",
    ),
    created(
        "e2",
        "t2",
        "2026-01-03T08:00:00Z",
        geo_region="Norte",
        dane_city_code="05001",
        pqrs_type="Q",
    ),
    moved("e3", "t2", "RADICATED"),
)
GAZETTEER = (
    "codigo departamento,codigo municipio,nombre departamento,nombre municipio,longitud,latitud",
    "5,5001,Norte,Villa,-75.5,6.25",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Yield a directory containing the input files and a lake populated by one pipeline run."""
    folder = tmp_path_factory.mktemp("cli")
    input_path = write_lines(folder / "in" / "a.jsonl", *SAMPLE_EVENTS)
    gazetteer_path = write_lines(folder / "geo.csv", *GAZETTEER)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "get_session", lambda: spark)
        cli.main(
            [
                "--lake",
                str(folder),
                "flow",
                "--input",
                input_path,
                "--run-id",
                "a",
                "--gazetteer",
                gazetteer_path,
            ]
        )
        yield folder


@pytest.fixture
def run(folder, capsys):
    def run_command(*arguments, status=0):
        capsys.readouterr()
        assert cli.main(["--lake", str(folder), *map(str, arguments)]) == status
        return [json.loads(text) for text in capsys.readouterr().out.splitlines()]

    return run_command


def test_sql_queries_views(run):
    assert run(
        "sql", "--query", "SELECT ticket_id, current_status FROM v_tickets_open"
    ) == [{"ticket_id": "t2", "current_status": "RADICATED"}]


@pytest.mark.parametrize("name", [*reports.REPORTS, *reports.MAPS])
def test_every_report_returns_rows_from_serving_tables(run, folder, name):
    assert run("report", "--name", name, "--gazetteer", folder / "geo.csv")


def test_sql_binds_parameters_and_writes_output(spark, run, tmp_path):
    query = "SELECT ticket_id FROM v_tickets_open WHERE array_contains(:types, pqrs_type) AND region = :region"
    for region, expected in (("Norte", [{"ticket_id": "t2"}]), ("x' OR '1'='1", [])):
        assert (
            run(
                "sql",
                "--query",
                query,
                "--parameters",
                json.dumps({"types": ["Q"], "region": region}),
            )
            == expected
        )
    run(
        "sql", "--query", "SELECT * FROM v_sla_summary", "--output", tmp_path / "answer"
    )
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 2


def test_reports_apply_dashboard_filters(run):
    rows = run(
        "report",
        "--name",
        "national_series",
        "--first-day",
        "2026-01-02",
        "--types",
        "Q",
        "R",
    )
    assert [tuple(row.values()) for row in rows] == [
        ("2026-01-02", "Q", 0),
        ("2026-01-03", "Q", 1),
    ]


def test_failed_check_sets_nonzero_exit_status(run):
    results = run("check", "--run-id", "a", status=1)
    assert [row["check_name"] for row in results if row["result"] == "FAIL"] == [
        "closed_before_created"
    ]


def test_unknown_run_id_fails_without_traceback(run):
    assert run("gold", "--run-id", "never-ran", status=1) == []


def test_running_stages_individually_matches_flow_checksums(run, folder):
    [landed] = run("land", "--input", folder / "in", "--run-id", "b", "--source", "web")
    run("bronze", "--input", landed["path"], "--run-id", "b")
    run("silver", "--run-id", "b", "--format", "json")
    run("gold", "--run-id", "b")
    flow_checksums, stage_checksums = (
        {row["dataset"]: row["checksum"] for row in run("manifest", "--run-id", run_id)}
        for run_id in "ab"
    )
    assert flow_checksums == stage_checksums


def test_backfill_can_be_loaded(run):
    [written] = run(
        "backfill",
        "--run-id",
        "c",
        "--first-day",
        "2026-01-03",
        "--last-day",
        "2026-01-04",
    )
    [loaded] = run("load", "--run-id", "c")
    assert written["kpi_volume_geo_daily"] == 1
    assert loaded["kpi_volume_geo_daily"] == {
        "offered_rows": 1,
        "refused_rows": 0,
        "stored_rows": 2,
    }


def test_maintenance_commands(run, folder, tmp_path):
    assert (
        run("--serving-dir", tmp_path / "elsewhere", "catalogues")[0]["dim_status"]
        == 10
    )
    assert (tmp_path / "elsewhere" / "dim_status").is_dir()
    assert run(
        "geography", "--gazetteer", folder / "geo.csv", "--output", tmp_path / "csv"
    ) == [{"rows": 1}]
    assert sum(row["count"] for row in run("standings", "--run-id", "a")) == 2
    assert (
        len(run("export", "--url", "jdbc:derby:memory:cli;create=true")[0]["tables"])
        == 13
    )


def test_analyse_places_and_restate_commands(run, folder, tmp_path):
    results = {name: run("analyse", "--analysis", name) for name in reports.ANALYSES}
    assert [name for name, rows in results.items() if not rows] == ["topic_bursts"]
    assert [
        row["observed"]
        for row in run("places", "--run-id", "a", "--gazetteer", folder / "geo.csv")
    ] == [100, 100]
    state = {
        "name": "RADICATED",
        "is_terminal": False,
        "sla_behaviour": "PAUSE",
        "next_states": [],
    }
    states_path = write_lines(
        tmp_path / "states.json", json.dumps({"version": "v2", "states": [state]})
    )
    [counts] = run(
        "restate", "--states", states_path, "--run-id", "a", "--as-of", "2026-03-01"
    )
    assert (counts["became_late"], counts["became_in_time"]) == (0, 1)


def test_stream_resumes_from_checkpoint(run, folder):
    assert (
        run("stream", "--input", folder / "in")
        == run("stream", "--input", folder / "in")
        == [{"batches": 1}]
    )


def test_emails_and_train_commands(run, awkward_dir):
    assert (
        len(
            run(
                "emails",
                "--input",
                f"{awkward_dir}/raw_emails.parquet",
                "--run-id",
                "a",
            )
        )
        == 10
    )
    scores = run(
        "train", "--input", f"{awkward_dir}/request_texts.parquet", "--run-id", "a"
    )
    assert {row["model_version"] for row in scores} == {"tfidf_lr_v1", "rules_pqrs_v1"}


def test_tagger_and_embed_commands(run, data_root):
    data_dir = data_root / "sf0.001"
    tagger_args = (
        "--input",
        data_dir / "raw_emails.parquet",
        "--directory",
        data_dir / "entity_names.parquet",
    )
    assert all(
        row["emails_count"] > 0 for row in run("tagger", *tagger_args, "--run-id", "a")
    )
    scores = run(
        "embed", "--input", data_dir / "request_texts.parquet", "--run-id", "a"
    )
    assert {"accuracy", "f1"} <= {row["metric"] for row in scores}
