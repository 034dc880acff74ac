"""Small test corpora. All texts, people and contact details in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources.tables import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for two synthetic languages.
SYLLABLES = {
    "xa": "ka lo mi ta ru ne so pa".split(),
    "xb": "sch ung ein ber dt zw ick öh".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "\n\nsame\nsame\n \n \n",
    "It's  two   spaces\u00a0and\u2003others\u0085 \u00a0 here\x1c\x00 ",
    "漢字かな 🙂🙂 e\u0301 İ ǅ \U0001e4d0's \U00011f04x",
    "one <|endoftext|>two  <|endoftext|> <|endoftext",
    "x" * 30_000,
    "1 2 3 4 5 6 7 8 " * 3,
]


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    """Generate deterministic text with a skewed word distribution and occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 3, 4))))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ".\n"), (12, 1, 1))[0] for word in words
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a DataFrame from texts or partial rows, with IDs starting at 0 and up to three partitions."""
    partial_rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    rows_with_defaults = (
        {"doc_id": n, "lang": "xa", "source": "web"} | row
        for n, row in enumerate(partial_rows)
    )
    return create_local_df(spark, SCHEMA, rows_with_defaults).coalesce(3)


def run_duckdb_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the given DataFrames and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
