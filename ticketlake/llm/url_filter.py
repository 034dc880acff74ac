"""Allow or block URLs using arbitrarily large lists of hosts, path prefixes and host keywords, without UDFs.

Each URL is expanded into a few candidate lookup keys, and a Bloom filter ``cascade`` over the keys of all URLs gives
an exact membership test. Pages are never joined or shuffled, so even a host with a third of them causes no skew.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.rows import record
from ticketlake.llm import cascade
from ticketlake.llm.columns import (
    ascii_lower,
    bind_once,
    unique_column_name,
    clean_utf8_text,
    with_struct_fields,
)

RULES_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_WORD = "word"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_words: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``blocked_word`` and ``verdict`` based on each row's ``url``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Each rule allows or blocks its ``host`` and all subdomains when the URL path starts with the rule's ``path``.
    The longest match is reported as ``rule`` and determines the verdict. Ties prefer the longer host, then blocking.
    Rules without a host are ignored and a null path is treated as empty. An unknown verdict, a host containing ``/``
    or a non-empty path that does not start with ``/`` raises ValueError.

    If no rule matches, a URL is blocked when a ``word`` in ``blocked_words`` equals a complete run of letters in its
    host; ``blocked_word`` is the alphabetically first match. All rows are preserved, including duplicates.
    """
    rules = rules.select(
        "verdict",
        ascii_lower(clean_utf8_text("host")).alias("host"),
        clean_utf8_text("path").alias("path"),
    )
    rules = rules.filter(F.col("host") != "")
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~F.col("host").contains("/")
        & F.col("path").rlike(r"^(/|\z)")
    )
    if invalid_rule := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"a rule allows or blocks a host and a path that begins with '/': {invalid_rule}"
        )
    rule_keys = rules.select(
        F.concat("verdict", F.lit(" "), "host", "path").alias("key")
    )
    if blocked_words is not None:
        rule_keys = rule_keys.union(
            blocked_words.select(
                F.concat(F.lit(f"{_WORD} "), ascii_lower(F.col("word")))
            )
        )

    url = clean_utf8_text("url")
    hits_col = unique_column_name(pages, "hits")
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})
    hits_df = cascade.with_matching_keys(
        parsed_df, _keys(_distinct_rule_lengths(rules)), rule_keys, hits_col
    )
    return with_struct_fields(
        hits_df, bind_once(F.col(hits_col), _resolve_verdict)
    ).drop(hits_col)


def _distinct_rule_lengths(rules: DataFrame) -> Column:
    """Return the rules' distinct (host ``labels``, path ``characters``) counts as a literal; a few thousand at most."""
    lengths_df = rules.select(
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    lengths_json = json.dumps(
        [row.asDict() for row in sorted(lengths_df.distinct().collect())]
    )
    return F.from_json(
        F.lit(lengths_json), "array<struct<labels: int, characters: int>>"
    )


def _keys(rule_lengths: Column) -> Column:
    """Build a URL's candidate lookup keys. Using only the rules' lengths bounds the key count for very long URLs."""
    host, path = F.col("host"), F.col("path")

    def build_rule_keys(lengths: Column) -> Column:
        suffix = F.call_function(
            "substring_index", host, F.lit("."), -lengths["labels"]
        )
        rule = F.concat(suffix, F.left(path, lengths["characters"]))
        return F.array(
            *(F.concat(F.lit(f"{verdict} "), rule) for verdict in (ALLOW, BLOCK))
        )

    candidate_lengths = F.filter(
        rule_lengths, lambda lengths: lengths["characters"] <= F.octet_length(path)
    )
    word_keys = F.transform(
        F.regexp_extract_all(host, F.lit("[a-z]+"), 0),
        lambda word: F.concat(F.lit(f"{_WORD} "), word),
    )
    return F.array_distinct(
        F.concat(F.flatten(F.transform(candidate_lengths, build_rule_keys)), word_keys)
    )


def _resolve_verdict(hits: Column) -> Column:
    def parse_key(key: Column) -> Column:
        kind = F.substring_index(key, " ", 1)
        text = F.substr(key, F.length(kind) + 2)
        host = F.substring_index(text, "/", 1)
        return record(
            length=F.length(text), host_length=F.length(host), kind=kind, text=text
        )

    parsed_hits = F.transform(hits, parse_key)
    rule = F.array_max(F.filter(parsed_hits, lambda hit: hit["kind"] != _WORD))
    word = F.when(
        rule.isNull(),
        F.array_min(F.filter(parsed_hits, lambda hit: hit["kind"] == _WORD)["text"]),
    )
    verdict = F.coalesce(rule["kind"], F.when(word.isNull(), ALLOW).otherwise(BLOCK))
    return record(rule=rule["text"], blocked_word=word, verdict=verdict)
