"""Tests for numbering rows in storage order."""

from tests.build import records
from ticketlake.llm.positions import with_row_position


def test_positions_follow_file_order_regardless_of_file_size_and_shuffles(
    spark, tmp_path
):
    path = str(tmp_path / "rows")
    # Later files are larger, and Spark reads large files first.
    df = spark.range(0, 600, 1, 12).selectExpr(
        "id", "repeat(md5(string(id)), id) AS text", "'x' AS _metadata"
    )
    df.write.option("maxRecordsPerFile", 20).parquet(path)
    numbered_df = with_row_position(spark.read.parquet(path).repartition(5))
    assert numbered_df.columns == [*df.columns, "position"]
    assert sorted((row["position"], row["id"]) for row in records(numbered_df)) == [
        (n, n) for n in range(600)
    ]


def test_in_memory_rows_keep_their_order_with_nulls_and_duplicates(spark):
    df = (
        spark.range(6)
        .selectExpr("nullif(id div 2, 0) AS file", "'old' AS position")
        .orderBy("file")
    )
    actual = sorted(records(with_row_position(df)), key=lambda row: row["position"])
    assert actual == [
        {"file": file, "position": n} for n, file in enumerate([None, None, 1, 1, 2, 2])
    ]
    assert records(with_row_position(df.limit(0))) == []
