"""End-to-end tests for the five-stage pipeline, on a corpus with a test case for each stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.build import records
from tests.llm.texts import documents, generate_text
from ticketlake.llm import mixing
from ticketlake.llm.queries import BPE_FILE, MIXTURE, get_tokenizer_path


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on rows with colliding extra columns and returns each stage's output."""
    monkeypatch.setattr(corpus_pipeline, "new_workspace", lambda _: str(tmp_path))

    def run_pipeline(rows):
        docs = documents(spark, rows).selectExpr(
            "*", "1 AS spans", "2 AS rejected", "3 AS n_tokens", "4 AS digest"
        )
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        corpus_pipeline.run(spark, str(tmp_path))
        stage_dfs = [
            spark.read.parquet(str(tmp_path / f"{name}.parquet"))
            for name, _ in corpus_pipeline.STAGES
        ]
        assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
        return map(records, stage_dfs)

    return run_pipeline


def test_each_stage_produces_expected_output(spark, run):
    rows = [
        {"doc_id": n, "text": generate_text(n, 150), "source": "hot" if n > 9 else None}
        for n in range(60)
    ]
    # The name and email address are synthetic test data.
    for pii_row in (rows[0], rows[20]):
        pii_row["text"] += "ka " * 10 + "Sopakalomita kalo@mita.example"
    invalid_rows = [{"text": text} for text in (None, "", "12 34" * 100_000)]
    invalid_rows.append({"text": "Погода в этом году очень сухая.", "lang": None})
    duplicate_rows = [
        rows[1],
        {"text": rows[2]["text"]},
        {"text": rows[3]["text"] + " ka"},
    ]
    language_filtered, deduplicated, masked, mixed, encoded = run(
        rows + invalid_rows + duplicate_rows
    )

    assert sorted(row["doc_id"] for row in language_filtered) == sorted(
        [*range(60), 1, 65, 66]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(60))
    expected_texts = {
        row["doc_id"]: row["text"].replace("Sopakalomita kalo@mita.example", " [EMAIL]")
        for row in rows
    }
    assert {row["doc_id"]: row["text"] for row in masked} == expected_texts
    assert all(row["n_chars"] == len(row["text"]) for row in masked)
    source_counts = Counter(row["source"] for row in mixed)
    # An entropy of 0.98 gives weights of 0.583 and 0.417, and the budget is the total token count of all 60 documents.
    assert source_counts == {"hot": 35, None: 25}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BPE_FILE))
    expected = [
        (row["doc_id"], tokenizer.encode(expected_texts[row["doc_id"]]).ids)
        for row in mixed
    ]
    assert sorted((row["doc_id"], row["ids"]) for row in encoded) == sorted(expected)

    schedule_df = mixing.build_schedule(documents(spark, masked), MIXTURE)
    scheduled_rows = records(
        schedule_df.select("document.*", "progress", "token_offset")
    )
    scheduled_rows.sort(
        key=lambda row: (row["progress"], row["source"] or "", row["token_offset"])
    )
    assert {row["position"]: row["doc_id"] for row in encoded} == dict(
        enumerate(row["doc_id"] for row in scheduled_rows)
    )


def test_pipeline_handles_empty_input(run):
    assert list(run([])) == [[]] * 5
