"""Predefined corpus jobs. Each takes a session and a directory of Parquet tables, and processes its full input table.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import (
    alignment,
    bpe,
    fertility,
    jaccard,
    language,
    mixing,
    ngram_model,
    pii,
    search,
    url_filter,
    warc,
)
from ticketlake.llm.columns import fold
from ticketlake.llm.execution import checkpoint_and_free_shuffles
from ticketlake.llm.identifiers import KINDS
from ticketlake.session import new_workspace
from ticketlake.sources.tables import create_local_df, repartition_if_small, table_path

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
FERTILITY_FILES = (PIECE_FILE, "byte_bpe_multi_50k.tiktoken")
MIXTURE = mixing.MixtureConfig(target_entropy=0.98, max_epochs=4.0, budget_share=1.0)

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Host keywords that indicate advertising, gambling, adult content, drug sales or fraud.
BLOCKED_HOST_WORDS = """
    ads adserver adult bet bets betting casino escort gambling malware phishing pills poker porn spam viagra warez xxx
""".split()


def read_corpus(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``conversations``."""
    return repartition_if_small(spark.read.parquet(table_path(sf_dir, table_name)))


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def _is_held_out(num_folds: int) -> Column:
    return (fold(F.col("doc_id"), num_folds) == 1).alias("held_out")


def encode_documents(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, the ``passthrough_cols`` and the token ``ids``.

    Null or empty text produces no tokens. Duplicate rows are preserved.
    """
    return bpe.encode(docs, get_tokenizer_path(BPE_FILE), carry=passthrough_cols)


def round_trip_digests(tokens_df: DataFrame) -> DataFrame:
    """Decode the output of ``encode_documents`` and compute SHA-256 digests of the ids and the decoded text.

    Returns ``doc_id``, ``n_tokens``, both digests, ``ids`` and any passthrough columns for every input row.
    For a row with no tokens, both digests are the hash of the empty string.
    """
    return bpe.decode(tokens_df, get_tokenizer_path(BPE_FILE)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *tokens_df.drop("doc_id", "ids").columns,
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests used to verify the encode/decode round trip."""
    return round_trip_digests(encode_documents(read_corpus(spark, sf_dir))).drop("ids")


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a training schedule with temperature-scaled source weights: which documents, how often and when."""
    token_counts = checkpoint_and_free_shuffles(
        read_corpus(spark, sf_dir).select(
            "doc_id", "source", mixing.count_word_tokens().alias("tokens")
        )
    )
    schedule = mixing.build_schedule(token_counts, MIXTURE, F.col("tokens"))
    return schedule.select("document.doc_id", "document.source", *schedule.columns[1:])


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language. One third of the documents are held out from training."""
    docs = read_corpus(spark, sf_dir)
    model = language.fit(docs.filter(~_is_held_out(3)))
    return language.identify_language(
        docs.select("doc_id", _is_held_out(3), "text"), model
    ).drop("text")


def fertility_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that pass the base quality rules and have typical tokenizer fertility for their language."""
    quality_df = fertility.assess_quality(
        read_corpus(spark, sf_dir),
        [get_tokenizer_path(name) for name in FERTILITY_FILES],
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and class, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard.similarity_join(read_corpus(spark, sf_dir))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and list the records."""
    archive_dir = new_workspace(spark)
    warc.write_archives(read_corpus(spark, sf_dir, "pages"), archive_dir)
    records = warc.catalogue(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the spans of personal identifiers (PII) in each document, and of terms that would reveal one."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.sanitise(read_corpus(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def trigram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model of the corpus. One fifth are held out from training."""
    docs = read_corpus(spark, sf_dir)
    model = ngram_model.fit(docs.filter(~_is_held_out(5)), new_workspace(spark))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scored_df = ngram_model.score(docs, model)
    return scored_df.select(
        "doc_id",
        _is_held_out(5),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent the pairings are in the corpus."""
    tokenizers = alignment.TokenizerPair.read(
        spark, get_tokenizer_path(BPE_FILE), get_tokenizer_path(PIECE_FILE)
    )
    aligned_df = alignment.align(
        alignment.tokenise(read_corpus(spark, sf_dir), tokenizers), tokenizers
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return aligned_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest
    )


def lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search.rank(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS_SQL = f"regexp_extract_all({_LOWER_SQL.format('text')}, '{search.TERM}')"

LEXICAL_SEARCH_SQL = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS place, doc_id, {_TERMS_SQL} AS terms, len(terms) AS n FROM documents WHERE n > 0),
    postings AS (
        SELECT place, doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT place, doc_id, n, unnest(terms) AS term FROM texts) GROUP BY place, doc_id, n, term),
    scores AS (
        SELECT item_id, doc_id,
               sum(floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
                   * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * size // total))))::BIGINT AS score
        FROM postings JOIN (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) USING (term),
             (SELECT count(*) AS size, sum(n) AS total FROM texts)
        GROUP BY item_id, place, doc_id)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to ``BLOCKED_HOST_WORDS`` if none match."""
    rules = create_local_df(spark, url_filter.RULES_SCHEMA, URL_RULES)
    blocked_words = create_local_df(spark, "word string", zip(BLOCKED_HOST_WORDS))
    verdicts_df = url_filter.apply_url_rules(
        read_corpus(spark, sf_dir, "pages").select("page_id", "url"),
        rules,
        blocked_words,
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_word"
    )


URL_VERDICTS_SQL = f"""
    SELECT page_id, host, path, best.rule,
           coalesce(best.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
           if(best IS NULL, word, NULL) AS blocked_word
    FROM (SELECT *, list_min(list_intersect(regexp_extract_all(host, '[a-z]+'), {BLOCKED_HOST_WORDS})) AS word,
                 (SELECT arg_max(struct_pack(rule := domain || prefix, verdict), length(domain || prefix))
                  FROM (VALUES {", ".join(map(str, URL_RULES))}) AS rules (verdict, domain, prefix)
                  WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)) AS best
          FROM (SELECT page_id, {_LOWER_SQL.format("regexp_extract(rest, '^[^/?#]*')")} AS host,
                       regexp_extract(rest[length(host) + 1:], '^[^?#]*') AS path
                FROM (SELECT page_id, if(url LIKE '%://%', url[instr(url, '://') + 3:], '') AS rest FROM pages)))"""
