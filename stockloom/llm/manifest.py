"""Merkle manifest: a root digest for the whole corpus and an inclusion proof for each document.

Each source has a tree over its documents, ordered by id, whose root is the source's *subroot*. A
second tree over the subroots, ordered by source, produces the corpus *root*. A *sibling group* is
up to ``fan_out`` adjacent nodes, whose parent is the SHA-256 of their concatenated hex digests. A
single leaf is its own subroot, and a single subroot is the root.

A node's position determines its group key and its index in the group, so each level needs only a
group-by. Texts are read once and never shuffled. Proofs are propagated top-down per sibling group
and expanded per document only after the last shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from stockloom.functions.base import aliased_exprs, quote_identifier
from stockloom.llm.bitmap_index import with_group_positions
from stockloom.llm.corpus import restore_input_columns, save, stash_input_columns
from stockloom.operators.ranking import rank_rows

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RESULT_COLUMNS = ("doc_id", "source", "leaf", "subroot", "root", "proof")
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


def leaf_digest(**overrides: Column) -> Column:
    """Hash a document's ``LEAF_FIELDS``, substituting any values given in ``overrides``.

    Each field is serialized as ``<byte length>:<value>``, or as ``-`` if it is null.
    """
    values = [overrides.get(name, col(name)).cast("string") for name in LEAF_FIELDS]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in length_prefixed]), 256)


@dataclass(frozen=True)
class _Forest:
    """A set of Merkle trees, stored bottom-up as one DataFrame of sibling groups per level.

    Each group has its ``tree``, its position in the level (``place``), its ``children`` and their
    parent's ``digest``. ``width`` is the total number of children at that level of the tree.
    """

    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def over(cls, nodes: DataFrame, fan_out: int) -> "_Forest":
        """Build a forest from leaves with ``tree``, ``place``, ``width`` and ``node.digest``."""
        levels = []
        while not levels or not nodes.isEmpty():
            slots_sql = (
                f"map_from_entries(collect_list(struct(int(place % {fan_out}), node)))"
            )
            children_sql = "transform(sequence(0, size(slots) - 1), slot -> slots[slot]) AS children"
            digest_sql = "sha2(array_join(children.digest, ''), 256)"
            groups = save(
                nodes.groupBy(
                    "tree", "width", *aliased_exprs(place=f"place div {fan_out}")
                )
                .agg(*aliased_exprs(slots=slots_sql))
                .selectExpr("* EXCEPT (slots)", children_sql)
                .selectExpr(
                    "*", f"if(width = 1, children[0].digest, {digest_sql}) AS digest"
                )
            )
            levels.append(groups)
            nodes = groups.filter(f"width > {fan_out}").selectExpr(
                "tree",
                "place",
                f"(width - 1) div {fan_out} + 1 AS width",
                "struct(digest) AS node",
            )
        return cls(levels, fan_out)

    def tops(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest`` and the ``level`` of its topmost group."""
        roots = [
            groups.filter(f"width <= {self.fan_out}").selectExpr(
                "tree", "digest", f"{level} AS level"
            )
            for level, groups in enumerate(self.levels)
        ]
        return reduce(DataFrame.union, roots)

    def descend(self, roots: DataFrame) -> DataFrame:
        """Return each leaf ``node`` with its ``proof``, which ends with its tree root's proof.

        ``roots`` has a ``proof`` for each row of :meth:`tops`, and a pass-through ``crown`` column.
        """
        parents = None
        for level, groups in reversed(list(enumerate(self.levels))):
            # Treat each root as a parent with no siblings for its tree's topmost group.
            parent_proofs = roots.filter(f"level = {level}").selectExpr(
                "tree",
                "0L AS parent",
                "CAST(NULL AS array<string>) AS digests",
                "proof",
                "crown",
            )
            parent_proofs = (
                parent_proofs if parents is None else parent_proofs.union(parents)
            )
            groups = groups.selectExpr("*", f"place div {self.fan_out} AS parent")
            group_proofs = groups.join(
                parent_proofs.hint("shuffle_hash"), ["tree", "parent"]
            ).selectExpr(
                "tree",
                "place",
                "if(width > 1, children.digest, NULL) AS digests",
                f"{_prepend_proof_step_sql(f'int(place % {self.fan_out})')} AS proof",
                "crown",
                "children",
            )
            parents = group_proofs.drop("children")
        leaves = group_proofs.selectExpr("*", "posexplode(children) AS (slot, node)")
        return leaves.selectExpr(
            "tree", "node", f"{_prepend_proof_step_sql('slot')} AS proof", "crown"
        )


@dataclass(frozen=True)
class Manifest:
    """The per-source document trees and the top-level tree over their subroots."""

    documents: _Forest
    sources: _Forest

    def root(self) -> str | None:
        """Return the root digest of the corpus, or ``None`` if it is empty."""
        row = self.sources.tops().first()
        return row and row.digest

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``. Two corpora differ only where these do."""
        return self.documents.tops().selectExpr("tree.source", "digest AS subroot")

    def proofs(self) -> DataFrame:
        """Return the inclusion proof of each document.

        The columns are ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof``,
        followed by the ``keep`` columns. A proof has one step per level up to the root, holding the
        concatenated digests of the ``left`` and ``right`` siblings.
        """
        root = self.sources.tops().selectExpr(
            "*", f"{_EMPTY_PROOF_SQL} AS proof", "digest AS crown"
        )
        root_digests_sql = "struct(node.digest AS subroot, crown AS root) AS crown"
        subroots = self.sources.descend(root).selectExpr(
            "node.tree", "node.level", "proof", root_digests_sql
        )
        return self.documents.descend(save(subroots)).selectExpr(
            "node.kept.doc_id",
            "tree.source",
            "node.digest AS leaf",
            "crown.*",
            "proof",
            "node.kept.* EXCEPT (doc_id)",
        )


def build_manifest(
    docs: DataFrame, *, fan_out: int = 16, keep: Sequence[str] = ()
) -> Manifest:
    """Build a manifest with one leaf per row, hashed from its ``LEAF_FIELDS``.

    Columns in ``keep`` are passed through to the proofs, unless their name collides with a result
    column. Other columns are ignored.

    Null is distinct from the empty string in every field. Null sources are grouped into one source
    that sorts first, and null ids sort first within their source. Rows with the same id are ordered
    by digest, and duplicate rows each get a leaf. Texts are hashed in full. Empty input produces no
    root and no proofs.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    passthrough = struct(
        doc_id,
        *[
            quote_identifier(name)
            for name in keep
            if name.lower() not in _RESULT_COLUMNS
        ],
    )
    leaves = docs.select(
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("tree"),
        doc_id,
        struct(leaf_digest().alias("digest"), passthrough.alias("kept")).alias("node"),
    )
    document_forest = _Forest.over(
        with_group_positions(save(leaves), "tree", ["node.digest"]), fan_out
    )

    subroots = save(document_forest.tops())
    source_leaves = rank_rows(subroots, [], ["tree"]).selectExpr(
        "true AS tree",
        "rank - 1 AS place",
        f"{subroots.count()}L AS width",
        "struct(digest, tree, level) AS node",
    )
    return Manifest(document_forest, _Forest.over(source_leaves, fan_out))


def verify_proofs(df: DataFrame, leaf: Column | None = None) -> DataFrame:
    """Recompute the root from each row's leaf and ``proof``, and compare it with ``root``.

    ``leaf`` defaults to the digest of the row's ``LEAF_FIELDS``. Adds ``folded_root`` and
    ``verified`` (false if the proof or root is null), replacing any columns with the same name.
    """

    def apply_proof_step(digest: Column, step: Column) -> Column:
        return sha2(concat(step["left"], digest, step["right"]), 256)

    computed_root = aggregate(
        "proof", leaf_digest() if leaf is None else leaf, apply_proof_step
    )
    with_roots = stash_input_columns(df, folded=computed_root, root=col("root"))
    is_verified = expr("nvl(folded = root, false)")
    return restore_input_columns(
        with_roots, df, folded_root=col("folded"), verified=is_verified
    )


def proof_digest() -> Column:
    """Return a fingerprint of ``proof``: the SHA-256 of its sibling digests, from leaf to root."""
    return expr(
        "sha2(array_join(transform(proof, step -> step.left || step.right), ''), 256)"
    )


def _prepend_proof_step_sql(index_sql: str) -> str:
    """Build SQL that prepends the step for ``digests[index_sql]`` to a group's ``proof``."""
    left_sql = f"array_join(slice(digests, 1, {index_sql}), '') AS left"
    right_sql = (
        f"array_join(slice(digests, {index_sql} + 2, size(digests)), '') AS right"
    )
    return f"if(digests IS NULL, proof, array_prepend(proof, struct({left_sql}, {right_sql})))"
