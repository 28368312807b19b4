"""Merkle manifest of a table: a root digest covering all rows, with a short inclusion proof for each.

Rows are the leaves of one tree per group, and the group roots (subroots) are the leaves of a top-level
tree. Nodes are content-addressed: each digest is stored once with its children, so identical subtrees
are deduplicated. A leaf's *path* is its group's rank followed by its own rank within the group, both
encoded with the fan-out as the base.

Proofs are built by top-down traversal. Starting at the root, each path digit selects a child and records
its siblings as a proof segment. The segments are then reversed into leaf-to-root order. Requests with a
common path prefix share that part of the traversal, so the root is expanded once, not once per request.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.frames import stored, unique_column_name, with_struct_fields
from riskloom.operators.numbering import numbered
from riskloom.sources.files import SharedPath
from riskloom.workspace import Store, scratch_steps

FAN_OUT = 8

# Path digits are limited to 0-9 and A-Z.
MAX_FAN_OUT = 36

PROOF_SCHEMA = "array<struct<position: int, siblings: array<string>>>"

_TABLES = ("nodes", "entries")
_HEADER_FILE = "manifest.json"


class Manifest(NamedTuple):
    """A Merkle tree: ``root``, ``nodes`` (``digest``, ``children``) and ``entries`` (``id``, ``leaf``, ``path``).

    Digests are SHA-256 in lowercase hex. The first ``group_digits`` digits of a path identify its subroot.
    """

    root: str | None
    nodes: DataFrame
    entries: DataFrame
    fields: list[str]
    row_id: str
    group_digits: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        fields: Sequence[str],
        group_col: str = "lang",
        id_col: str = "doc_id",
        fan_out: int = FAN_OUT,
    ) -> Manifest:
        """Build a manifest over the ``fields`` of every row. Other columns are ignored regardless of name.

        Groups are sorted by the bytes of their string value and leaves by id, both with nulls first. Ties
        on id are broken by digest, and each duplicate row gets its own leaf. Consecutive nodes are hashed
        in batches of up to ``fan_out`` until one remains. The root of a single-row table is its leaf, and
        an empty table has no root.

        Text of any length is hashed map-side, so only digests are shuffled. The leaves of a large group
        are ranked across multiple tasks.
        """
        if not 2 <= fan_out <= MAX_FAN_OUT or not fields:
            raise ValueError(
                f"a manifest needs a field, and a fan-out from 2 to {MAX_FAN_OUT}"
            )
        leaves = df.select(
            F.struct(F.col(group_col).cast("string").alias("name")).alias("group"),
            F.col(id_col).alias("id"),
            leaf_digest(fields).alias("leaf"),
            F.monotonically_increasing_id().alias("copy"),
        )
        entries, group_digits = _assign_paths(leaves, fan_out)
        root, nodes = _build_merkle_tree(entries)
        return cls(root, nodes, entries, list(fields), id_col, group_digits)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Manifest:
        header = json.loads((SharedPath(spark, directory) / _HEADER_FILE).read_text())
        return cls(
            **header,
            **{name: spark.read.parquet(f"{directory}/{name}") for name in _TABLES},
        )

    def save(self, directory: str) -> None:
        """Write the manifest to a new directory, header last so that a partial write cannot be loaded."""
        header = self._asdict()
        for name in _TABLES:
            header.pop(name).write.parquet(f"{directory}/{name}")
        (SharedPath(self.nodes.sparkSession, directory) / _HEADER_FILE).write_text(
            json.dumps(header)
        )

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot`` and ``proof`` columns for each row's ``path``, as listed in ``entries``.

        A proof has one segment per level, from leaf to root, with the node's ``position`` and ``siblings``.
        All three columns are null if the path is null or a node along it is missing. Existing columns
        with these names are overwritten, and the rest are preserved.
        """
        path = F.col("path")
        parent_col = unique_column_name(requests, "_parent")
        parent_nodes = self._descend(
            requests.where(path != "").select(_parent(path)).distinct()
        )
        node = F.col(parent_col)
        position = F.conv(F.right(path, F.lit(1)), MAX_FAN_OUT, 10).try_cast("int")
        leaf = F.get(node["children"], position)
        result = F.struct(
            leaf.alias("leaf"),
            self._subroot(path, leaf, node["subroot"]).alias("subroot"),
            F.reverse(
                _append_proof_segment(node["segments"], node["children"], position)
            ).alias("proof"),
        )
        root = F.lit(self.root).cast("string")
        root_only = F.struct(
            root.alias("leaf"),
            root.alias("subroot"),
            F.array().cast(PROOF_SCHEMA).alias("proof"),
        )
        parents = parent_nodes.select(F.struct("*").alias(parent_col))
        joined = requests.join(parents, _parent(path) == node["path"], "left")
        return with_struct_fields(
            joined, F.when(path == "", root_only).when(leaf.isNotNull(), result)
        ).drop(parent_col)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning one result per input row, including duplicates.

        Each result has the row's id, the :meth:`prove` output for the matching entry, the ``root``, the
        ``folded_root`` recomputed from the row's current values, and ``verified``, true if the roots match.
        If several entries share an id (including null), the first with matching content is used, falling
        back to the first overall. A row whose id is not in the manifest has no proof and fails verification.
        """
        id_key = F.struct("id").alias("named")
        content_key = F.struct("id", "leaf").alias("identical")
        actual = df.select(
            F.col(self.row_id).alias("id"), leaf_digest(self.fields).alias("leaf")
        )
        with scratch_steps(stored) as store:
            by_content = store(
                self.entries.groupBy(content_key).agg(F.min("path").alias("own"))
            )
            by_id = store(
                self.entries.groupBy(id_key).agg(F.min("path").alias("first"))
            )
            requests = stored(
                actual.select("*", id_key, content_key)
                .join(by_content, "identical", "left")
                .join(by_id, "named", "left")
                .select(
                    "id",
                    F.col("leaf").alias("presented"),
                    F.coalesce("own", "first").alias("path"),
                )
            )
        root = F.lit(self.root).cast("string")
        recomputed = self.prove(requests).withColumn(
            "folded_root", fold(F.col("presented"), F.col("proof"))
        )
        return recomputed.select(
            F.col("id").alias(self.row_id),
            "leaf",
            "subroot",
            root.alias("root"),
            "proof",
            "folded_root",
            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the ids whose rows differ from the manifest, with ``n_expected``, ``n_found`` and ``n_lost``.

        An inclusion proof only covers a row that is present, so :meth:`verify` cannot detect missing or
        duplicate rows. ``n_lost`` counts entries left over after matching them one-to-one with rows. The
        result is empty if and only if ``df`` matches the entries, in any order. Id matching is null-safe.
        """
        n_expected = F.col("n_expected")
        n_found = F.col("n_found")
        expected = self.entries.select(
            "id", "leaf", F.lit(1).alias("n_expected"), F.lit(0).alias("n_found")
        )
        actual = df.select(
            F.col(self.row_id), leaf_digest(self.fields), F.lit(0), F.lit(1)
        )
        totals = F.sum(n_expected).alias("n_expected"), F.sum(n_found).alias("n_found")
        n_lost = F.sum(F.greatest(n_expected - n_found, F.lit(0))).alias("n_lost")
        counts = (
            expected.union(actual)
            .groupBy("id", "leaf")
            .agg(*totals)
            .groupBy("id")
            .agg(*totals, n_lost)
        )
        return counts.where(
            (n_expected != n_found) | (F.col("n_lost") > 0)
        ).withColumnRenamed("id", self.row_id)

    def _descend(self, target_paths: DataFrame) -> DataFrame:
        """Traverse to ``target_paths``, returning nodes with their ``children`` and accumulated ``segments``."""
        path = F.col("path")
        frontier = self.nodes.where(F.col("digest") == self.root).select(
            F.lit("").alias("path"),
            F.col("digest").alias("subroot"),
            F.array().cast(PROOF_SCHEMA).alias("segments"),
            "children",
        )
        with scratch_steps(stored) as store:
            target_paths, levels = store(target_paths), [frontier]
            depths = _lengths(target_paths)
            lengths = F.explode(F.sequence(F.lit(0), F.length(path))).alias("length")
            prefixes = target_paths.select(path, lengths).select(
                F.left(path, "length").alias("path")
            )
            distinct_prefixes = store(prefixes.distinct())
            for depth in range(1, max(depths, default=0) + 1):
                matched_children = self._children(frontier).join(
                    distinct_prefixes, "path", "semi"
                )
                frontier = matched_children.join(self.nodes, "digest").select(
                    *frontier.columns
                )
                if depth in depths:
                    levels.append(frontier := store(frontier))
            return stored(reduce(DataFrame.union, levels))

    def _children(self, parents: DataFrame) -> DataFrame:
        position = F.col("position")
        digest = F.col("digest")
        path = F.concat("path", F.conv(position.cast("string"), 10, MAX_FAN_OUT))
        return parents.select(
            "*", F.posexplode("children").alias("position", "digest")
        ).select(
            path.alias("path"),
            digest,
            self._subroot(path, digest, F.col("subroot")).alias("subroot"),
            _append_proof_segment(F.col("segments"), F.col("children"), position).alias(
                "segments"
            ),
        )

    def _subroot(self, path: Column, digest: Column, parent_subroot: Column) -> Column:
        return F.when(F.length(path) <= self.group_digits, digest).otherwise(
            parent_subroot
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without needing the rest of the manifest."""

    def hash_parent(node: Column, segment: Column) -> Column:
        return _node_digest(
            F.array_insert(segment["siblings"], segment["position"] + 1, node)
        )

    return F.aggregate(proof, leaf, hash_parent)


def _assign_paths(leaves: DataFrame, fan_out: int) -> tuple[DataFrame, int]:
    """Assign a path to each leaf. Return the manifest entries and the length of the group prefix."""

    def to_digits(number: Column) -> Column:
        return F.conv(number.cast("string"), 10, fan_out)

    def tree_height(max_rank: Column) -> Column:
        return F.when(max_rank > 0, F.length(to_digits(max_rank))).otherwise(0)

    rank = F.col("rank")
    with scratch_steps(stored) as store:
        leaves = store(leaves)
        heights = leaves.groupBy("group").agg(
            tree_height(F.count("*") - 1).alias("height")
        )
        with numbered(heights, ["group"], rank=[]) as groups:
            group_digits = groups.agg(tree_height(F.max(rank))).first()[0]
            groups = store(
                groups.withColumn(
                    "prefix", F.lpad(to_digits(rank), group_digits, "0")
                ).drop("rank")
            )
        with numbered(leaves, leaves.columns, rank=["group"]) as ranked:
            path = F.concat(
                "prefix", F.lpad(to_digits(rank), F.col("height"), "0")
            ).alias("path")
            return (
                stored(ranked.join(groups, "group", "left").select("id", "leaf", path)),
                group_digits,
            )


def _build_merkle_tree(entries: DataFrame) -> tuple[str | None, DataFrame]:
    """Build the tree bottom-up and return its root digest and deduplicated nodes."""
    leaves = entries.select("path", F.col("leaf").alias("digest"))
    with scratch_steps(stored) as store:
        levels = _build_levels(leaves, store)
        root_row = (levels[-1] if levels else leaves).first()
        nodes = reduce(
            DataFrame.union, levels, _build_parent_nodes(leaves).limit(0)
        ).select("digest", "children")
        return root_row and root_row["digest"], stored(nodes.distinct())


def _build_levels(leaves: DataFrame, store: Store) -> list[DataFrame]:
    depths = _lengths(leaves)
    levels = []
    nodes = leaves.limit(0)
    for depth in range(max(depths, default=0), 0, -1):
        if depth in depths:
            nodes = nodes.union(leaves.where(F.length("path") == depth))
        levels.append(store(_build_parent_nodes(nodes)))
        nodes = levels[-1].select(*leaves.columns)
    return levels


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    children = F.sort_array(F.collect_list(F.struct("path", "digest")))["digest"].alias(
        "children"
    )
    parents = nodes.groupBy(_parent(F.col("path"))).agg(children)
    return parents.withColumn("digest", _node_digest(F.col("children")))


def _lengths(paths: DataFrame) -> set[int]:
    """Collect the distinct path lengths. The result is small because depth is logarithmic in group size."""
    return {length for (length,) in paths.select(F.length("path")).distinct().collect()}


def _parent(path: Column) -> Column:
    return F.left(path, F.length(path) - 1).alias("path")


def _append_proof_segment(
    segments: Column, children: Column, position: Column
) -> Column:
    siblings = F.filter(children, lambda _, idx: idx != position)
    return F.array_append(
        segments, F.struct(position.alias("position"), siblings.alias("siblings"))
    )


def _node_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)
