"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.build import january_date, values
from tests.compare import assert_same_rows
from tests.settings import changed_settings
from ticketlake import session
from ticketlake.functions.text import WHITE_SPACE
from ticketlake.operators import bronze, kpis, silver, skew, sla
from ticketlake.operators.dashboard import Selection
from ticketlake.operators.history import History
from ticketlake.plans import gold, layout, reports, serving
from ticketlake.queries import dashboard, geography, lifecycle
from ticketlake.queries import kpis as kpi_queries
from ticketlake.queries.quality import orphan_rows
from ticketlake.sources.datasets import Dataset, by_range
from ticketlake.sources.tables import create_local_df, read_table

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df):
    """Return the physical plan as a string with one operator per line."""
    return df._jdf.queryExecution().executedPlan().toString().replace(WHITE_SPACE, "")


def get_final_plan(df):
    """Execute the query and return its final plan, without AQE's "Initial Plan" sections."""
    df.collect()
    return re.sub(
        r"^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*",
        "",
        get_physical_plan(df),
        flags=re.MULTILINE,
    )


def get_shuffled_operators(plan):
    """Yield the operators whose nearest ancestor exchange is a shuffle rather than a broadcast."""
    ancestors = {}
    for operator in plan.splitlines():
        depth = len(operator) - len(operator.lstrip(" :+-"))
        ancestors = {level: name for level, name in ancestors.items() if level < depth}
        exchanges = [
            name
            for name in ancestors.values()
            if re.match("(Broadcast)?Exchange", name)
        ]
        if exchanges and exchanges[-1].startswith("Exchange"):
            yield operator
        ancestors[depth] = operator[depth:]


def test_tickets_plan_parses_json_once_and_shuffles_once(spark, sample_dir):
    events = bronze.events(read_table(spark, sample_dir, "event_log"))
    assert "Exchange" not in get_physical_plan(events)
    tickets_plan = get_physical_plan(silver.tickets(events))
    assert (tickets_plan.count("parseJson"), tickets_plan.count("Exchange")) == (1, 1)
    assert "partial_max" in tickets_plan


@pytest.mark.parametrize(
    "entity",
    [silver.tickets, silver.status_events, silver.messages, silver.attachments],
    ids=lambda fn: fn.__name__,
)
def test_silver_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, capsys, entity
):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": False}):
        entity(bronze.events(read_table(spark, sample_dir, "event_log"))).explain(
            "codegen"
        )
    method_bytes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_bytes) and max(method_bytes) <= 8_000


def test_volume_reads_only_three_columns(spark, sample_dir):
    [columns] = re.findall(
        "ReadSchema: struct<(.*)>",
        get_physical_plan(kpi_queries.kpi_volume_daily(spark, sample_dir)),
    )
    assert columns == "source_channel:string,pqrs_type:string,created_at:timestamp"


@pytest.mark.parametrize("kpi", kpis.GOLD_TABLES, ids=lambda kpi: kpi.name)
def test_kpi_table_scans_tickets_once(spark, sample_dir, kpi):
    assert (
        get_final_plan(
            kpi.from_tickets(read_table(spark, sample_dir, "tickets"))
        ).count("FileScan")
        == 1
    )


def test_dashboard_filters_use_partition_pruning_and_predicate_pushdown(
    spark, lake, awkward_dir
):
    gold.write_gold(
        read_table(spark, awkward_dir, "tickets"), lake.gold, "a", [kpis.VOLUME_DAILY]
    )
    gold_df = layout.GOLD[kpis.VOLUME_DAILY].read(spark, lake.gold, "a")
    plan = get_physical_plan(
        Selection(first_day=january_date(2), channels=["chat"]).apply(gold_df)
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2026-01-02", plan)
    assert "EqualTo(channel,chat)" in plan


@pytest.mark.parametrize(
    "query",
    [
        kpi_queries.kpi_backlog_geo_daily,
        kpi_queries.kpi_volume_dept_daily,
        kpi_queries.volume_spikes,
        dashboard.executive_kpis,
        dashboard.geo_metrics_map,
        geography.volume_drilldown,
        lifecycle.sla_clock,
        lifecycle.lifecycle_audit,
        lifecycle.closure_outlook,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_window_partitioned_by_ticket_only(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    assert not re.search(r"windowspecdefinition\(ticket_id#\d+, (?!piece)", plan)


def test_sla_standings_reuse_history_exchange_for_both_passes(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, name) for name in ("tickets", "status_events")
    )
    with changed_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_final_plan(sla.standings(*tables))
    assert re.search(
        r"ReusedExchange \[[^]]*event#[^]]*\], Exchange hashpartitioning\(ticket_id#\d+, piece",
        plan,
    )


def test_sla_clock_scans_history_columns_once(spark, sample_dir):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        get_final_plan(lifecycle.sla_clock(spark, sample_dir)),
    )
    assert len([columns for columns in read_schemas if columns]) == 1


def test_split_point_selection_sorts_only_a_bounded_sample(spark, monkeypatch):
    events = spark.range(1_000_000).selectExpr(
        "id AS arrival",
        "string(id) AS event_id",
        "'busy' AS ticket_id",
        "timestamp(id) AS ts",
        "'' AS status_to",
    )
    sort_inputs, order_by = [], type(events).orderBy
    monkeypatch.setattr(
        type(events),
        "orderBy",
        lambda df, *keys: sort_inputs.append(df) or order_by(df, *keys),
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 8_000}):
        History.by_time(events, distinct=True)
    assert [df.count() for df in sort_inputs] == [
        pytest.approx(skew.MAX_PROBES, rel=0.02)
    ]


@pytest.mark.parametrize(
    "target",
    [layout.TICKETS, layout.PREDICTIONS, layout.STATUS_EVENTS],
    ids=lambda t: t.name,
)
def test_small_merge_does_not_shuffle_existing_rows(
    spark, sample_dir, store, monkeypatch, target
):
    initial_df = read_table(spark, sample_dir, target.name).dropna(
        subset=list(target.key)
    )
    with store.transaction() as txn:
        txn.merge(target, initial_df)
    [existing_row] = store.read(target).limit(1).toArrow().to_pylist()
    batch_df = create_local_df(
        spark, target.schema, [existing_row, existing_row | {target.key[0]: "new"}]
    )
    count_before = store.read(target).count()
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        write_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with changed_settings(spark, NO_AUTOMATIC_BROADCAST), store.transaction() as txn:
        txn.merge(target, batch_df)
    assert len(write_plans) == 1 and "FileScan" in write_plans[0]
    assert not any(
        "FileScan" in operator for operator in get_shuffled_operators(write_plans[0])
    )
    assert store.read(target).count() == count_before + 1


def test_report_reads_only_selected_month_partitions(spark, sample_dir, store):
    with store.transaction() as txn:
        tables = gold.build_gold(
            read_table(spark, sample_dir, "tickets"), [kpis.VOLUME_NATIONAL_DAILY]
        )
        serving.merge_kpis(txn, tables, "a")
    report_df = reports.report(
        store, "national_series", Selection(january_date(30), january_date(32))
    )
    assert {re.search("month=([^/]+)", path)[1] for path in report_df.inputFiles()} == {
        "2026-01",
        "2026-02",
    }
    assert set(values(report_df, "day")) == {
        january_date(30),
        january_date(31),
        january_date(32),
    }


def test_orphan_check_aggregates_before_join(spark, sample_dir):
    with changed_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(orphan_rows(spark, sample_dir))
    assert plan.index("SortMergeJoin") < plan.index("partial_count")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    id_col = F.col("id")
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(id_col % 3 == 0, 1).when(id_col > 1, id_col % 4_000)
    )
    lookup_df = spark.range(3_000).select(id_col.alias("key"), (-id_col).alias("value"))
    with changed_settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": False}
    ):
        joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 30_000 / 4


def test_identical_rows_are_written_by_multiple_tasks(spark, tmp_path):
    dataset = Dataset(
        "copies",
        "source string, text string, run_id string",
        ("source",),
        ("text",),
        by_range,
    )
    dataset.write(
        spark.range(8_000, numPartitions=8).withColumn("source", F.lit("imap")),
        str(tmp_path),
        "a",
    )
    assert len(list(tmp_path.rglob("*.parquet"))) >= 4


def test_only_small_dimensions_are_broadcast(spark):
    facts = spark.range(10)
    with changed_settings(spark, NO_AUTOMATIC_BROADCAST):
        small_df, large_df = (
            spark.range(skew.MAX_BROADCAST_ROWS + extra) for extra in (0, 1)
        )
        assert "Broadcast" in get_physical_plan(
            facts.join(skew.broadcast_if_small(small_df), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            facts.join(skew.broadcast_if_small(large_df), "id")
        )


def test_lookup_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    for length, is_salted in ((10, False), (1_000, True)):
        lookup_df = spark.range(5).withColumn("text", F.lit("x" * length))
        assert (
            "salt"
            in get_physical_plan(
                skew.lookup_join(spark.range(10), lookup_df, ["id"], ["id"], "left")
            )
        ) == is_salted


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub that records ``setCheckpointDir`` calls in ``chosen``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_workspaces_are_unique_subdirectories_of_shared_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    first = session.new_workspace(cluster_session)
    second = session.new_workspace(cluster_session)
    assert first != second
    assert first.startswith("hdfs:///scratch/ticketlake-")


def test_shared_dir_is_optional_only_in_local_mode():
    local_session = make_stub_session("local[2]", {})
    assert [session.get_shared_dir(local_session)] == local_session.chosen
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_dir(make_stub_session(master, {}))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_uses_sort_merge_join_even_for_small_files(spark, sample_dir, how):
    predictions, tickets = (
        read_table(spark, sample_dir, name) for name in ("predictions", "tickets")
    )
    joined_df = skew.salted_join(
        predictions, tickets.select("ticket_id"), ["ticket_id"], ["arrival"], how
    )
    assert re.findall(
        r"(\w+Join)\S* \[ticket_id#\d+, salt#", get_final_plan(joined_df)
    ) == ["SortMergeJoin"]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "cast(id AS string) AS name", "id % 7 AS day", "id"
    )
    retained_ids = set(
        values(
            skew.prefilter_by_keys(df, df.where("id % 10 = 0").select("name", "day")),
            "id",
        )
    )
    assert retained_ids >= set(range(0, 100_000, 10)) and len(retained_ids) < 10_100
