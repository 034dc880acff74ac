"""Merkle trees over paragraphs and sections, using only built-in Spark functions.

Text is split into paragraphs on line feeds. A section ends at an empty paragraph, or at one whose hash starts with
a hex digit from 0 to 3. With this content-defined chunking, an insertion changes one branch without shifting the
others. Equal root hashes imply equal texts; when the roots differ, the differing branches locate the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.rows import record
from ticketlake.llm.columns import bind_once, clean_utf8_text, with_struct_fields

_HASH_DIGITS = 64
_MAX_POSITION = 2**31 - 1


def fingerprint(docs_df: DataFrame) -> DataFrame:
    """Add or replace ``root``, ``sections`` and ``paragraphs`` from the ``merkle_tree`` of each row's full ``text``.

    Null text is treated as empty. Rows are processed independently, without a shuffle.
    """
    return with_struct_fields(docs_df, merkle_tree(F.col("text")))


def compare(pairs_df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Diff two text columns by their Merkle trees, treating null as empty. Adds or replaces:

    - ``same`` and ``likeness``: whether the root hashes are equal, and the similarity score;
    - ``removed`` and ``added``: the ``changed_paragraphs`` of the old and new text respectively.
    """

    def diff_trees(trees: Column) -> Column:
        return F.struct(
            (trees[0]["root"] == trees[1]["root"]).alias("same"),
            likeness(trees[0], trees[1]).alias("likeness"),
            changed_paragraphs(trees[0], trees[1]).alias("removed"),
            changed_paragraphs(trees[1], trees[0]).alias("added"),
        )

    return with_struct_fields(
        pairs_df,
        bind_once(F.transform(F.array(old_col, new_col), merkle_tree), diff_trees),
    )


def merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a struct of ``root``, ``sections`` and ``paragraphs``, with hex SHA-256 hashes.

    Each section has a ``hash``, the 1-based position of its ``first`` paragraph and a ``size``. Each paragraph has a
    ``hash`` and a ``chars`` count that includes the line feed. Hashes are prefixed by level for domain separation.
    """

    def build_leaf(paragraph: Column) -> Column:
        return record(hash=_hash_node("p", paragraph), chars=F.length(paragraph) + 1)

    def build_tree(leaves: Column) -> Column:
        def is_section_end(position: Column) -> Column:
            return (
                (position == F.size(leaves))
                | (leaves[position - 1]["chars"] == 1)
                | (leaves[position - 1]["hash"] < "4")
            )

        def build_section(prev_end: Column, end: Column) -> Column:
            child_hashes = F.slice(leaves, prev_end + 1, end - prev_end)["hash"]
            return record(
                hash=_hash_node("s", child_hashes),
                first=prev_end + 1,
                size=end - prev_end,
            )

        def build_root(sections: Column) -> Column:
            return record(
                root=_hash_node("d", sections["hash"]),
                sections=sections,
                paragraphs=leaves,
            )

        def build_sections(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, index: build_section(
                    F.coalesce(F.get(ends, index - 1), F.lit(0)), end
                ),
            )

        return bind_once(
            bind_once(
                F.filter(F.sequence(F.lit(1), F.size(leaves)), is_section_end),
                build_sections,
            ),
            build_root,
        )

    return bind_once(
        F.transform(F.split(clean_utf8_text(text), "\n"), build_leaf), build_tree
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the Dice similarity (0 to 1) of the two trees' distinct paragraphs, weighted by character count."""

    def count_distinct_paragraph_chars(leaves: Column) -> Column:
        # Use string keys: Spark deduplicates strings by hashing, but structs by pairwise comparison.
        keys = F.array_distinct(
            F.transform(
                leaves,
                lambda leaf: F.concat(leaf["hash"], leaf["chars"].cast("string")),
            )
        )
        char_counts = F.transform(
            keys, lambda key: F.substr(key, F.lit(_HASH_DIGITS + 1)).cast("long")
        )
        return F.aggregate(char_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)

    left = tree["paragraphs"]
    right = other["paragraphs"]
    similarity = 2 - 2 * count_distinct_paragraph_chars(F.concat(left, right)) / (
        count_distinct_paragraph_chars(left) + count_distinct_paragraph_chars(right)
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the sorted, 1-based positions of the paragraphs in ``tree`` that differ from ``other``.

    Sections present in both trees are skipped. A paragraph in a remaining section is reported only if it appears in
    none of the other tree's changed sections, so a moved paragraph does not count as an edit.
    """

    def expand_changed_sections(left: Column, right: Column) -> Column:
        nodes = F.transform(
            left["sections"],
            lambda section, index: _make_node(section["hash"], index + 1),
        )
        sections = F.transform(
            _find_missing_positions(nodes, right["sections"]["hash"]),
            lambda position: left["sections"][position - 1],
        )
        positions = F.flatten(
            F.transform(
                sections,
                lambda section: F.sequence(
                    section["first"], section["first"] + section["size"] - 1
                ),
            )
        )
        return F.transform(
            positions,
            lambda position: _make_node(
                left["paragraphs"][position - 1]["hash"], position
            ),
        )

    return F.sort_array(
        _find_missing_positions(
            expand_changed_sections(tree, other),
            expand_changed_sections(other, tree)["hash"],
        )
    )


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat_ws("", F.lit(level), content), 256)


def _make_node(node_hash: Column, position: Column) -> Column:
    return record(hash=node_hash, place=position)


def _find_missing_positions(nodes: Column, hashes: Column) -> Column:
    """Return the positions of the ``nodes`` whose hash is not in ``hashes``.

    A search per node would be quadratic for long texts. Instead, two sentinels are added for each missing hash, so
    that its nodes lie between them after sorting.
    """

    def sort_with_sentinels(bound_nodes: Column) -> Column:
        missing_hashes = F.array_except(bound_nodes["hash"], hashes)
        sentinels = F.transform(
            missing_hashes,
            lambda key: F.array(
                _make_node(key, F.lit(0)), _make_node(key, F.lit(_MAX_POSITION))
            ),
        )
        return F.sort_array(F.concat(bound_nodes, F.flatten(sentinels)))["place"]

    def extract_between_sentinels(positions: Column) -> Column:
        def find_indices(sentinel: int) -> Column:
            return F.array_compact(
                F.transform(
                    positions,
                    lambda position, index: F.when(position == sentinel, index),
                )
            )

        def slice_between(start: Column, end: Column) -> Column:
            return F.slice(positions, start + 2, end - start - 1)

        return F.flatten(
            F.zip_with(find_indices(0), find_indices(_MAX_POSITION), slice_between)
        )

    return bind_once(bind_once(nodes, sort_with_sentinels), extract_between_sentinels)
