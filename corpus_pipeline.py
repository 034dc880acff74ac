"""Five-stage pipeline that turns raw documents into token ids for a training run.

Each stage takes the session, the previous stage's output and the input table directory. All stages but the last
preserve the input columns. Each stage's output is written as Parquet to the shared workspace and read back, so
losing an executor never recomputes an earlier stage. Every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import jaccard, language, mixing, pii
from ticketlake.llm.execution import checkpoint_and_free_shuffles
from ticketlake.llm.positions import with_row_position
from ticketlake.llm.queries import (
    MIXTURE,
    encode_documents,
    read_corpus,
    round_trip_digests,
)
from ticketlake.session import get_session, new_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's language labels."""
    return language.drop_rejected(docs, language.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest id in each cluster."""
    return jaccard.deduplicate(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them, then recompute ``n_chars``. Null text stays null."""
    return pii.sanitise(docs, spans=None).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply temperature sampling to downsample large sources and upsample small ones. Null counts as a source.

    Rows are returned in training order, with the sources' permuted blocks interleaved.
    """
    return mixing.mix(docs, MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null text), token count, and digests of the ids and decoded text.

    ``position`` is the row's index in the training run, which follows the order in which the mixed rows were stored.
    """
    positioned_df = with_row_position(docs.select("doc_id", "text"))
    # Checkpoint between encoding and decoding so that each task needs only one Python worker at a time, not two.
    return round_trip_digests(
        checkpoint_and_free_shuffles(encode_documents(positioned_df, "position"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("pii", mask_personal_data),
    ("temperature_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    workspace = new_workspace(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}.parquet")
        docs = read_corpus(spark, workspace, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
