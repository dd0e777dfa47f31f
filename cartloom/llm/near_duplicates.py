"""Groups of near-duplicate documents, from SuperMinHash bands and comparisons of whole shingle sets.

The pairs in a bucket are never listed, so a huge group of copies costs work in proportion to its size:

1. Documents with the same set become one node.
2. Each node is compared with the leaders of its buckets, and union-find groups the confirmed links.
3. Where a leader's followers still lie in different groups, those that have enough shingles in other groups to reach
   the threshold are compared in tiles of bounded size. So no link between two members of a bucket is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cartloom.distributed.joins import skew_join, repartition_for_fanout
from cartloom.llm.arrays import RaggedArray, lengths_to_offsets, find_sorted_indices
from cartloom.llm.batches import with_computed
from cartloom.llm.columns import document_key, join_index, sanitise_text, with_findings
from cartloom.llm.signatures import band_keys, shingle_sets, super_min_hash
from cartloom.llm.union_find import EDGE_SCHEMA, find_connected_components, union_find
from cartloom.session import rows_per_slice
from cartloom.sources.scratch import materialize_to_parquet

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"
_SLOTS_PER_BAND = 5
_SHINGLES_PER_MATMUL = 2048


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_miss: float = 1e-6,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept`` (it is the row's own).

    Documents are linked if the Jaccard similarity of their sets of word shingles is at least ``threshold``. There are
    enough bands for a pair right at the threshold to be overlooked with probability ``max_miss``; closer pairs are far
    safer. Shingles are compared by 64-bit hashes.

    A text with too few words is one shingle. A text that is null or has no word has none, and is linked with nothing.
    Each row is judged by its own text, also if its id is repeated. Rows without id pass links on, and are kept only if
    no row of their component has an id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    n_bands = ceil(log(max_miss) / log(max(1 - threshold**_SLOTS_PER_BAND, max_miss)))
    rule = _SimilarityRule(
        Fraction(threshold).limit_denominator(10**6), shingle_words, n_bands
    )
    keyed = docs.select(document_key().alias("document"), sanitise_text().alias("text"))

    sketched = with_computed(keyed, rule.sketch, [col("text")], _SKETCH_SCHEMA)
    sketches = materialize_to_parquet(
        sketched.drop("text").withColumn("node", monotonically_increasing_id())
    )
    one_of_them = min_by(struct("node", "document", "bands"), "node").alias("one")
    sets = materialize_to_parquet(
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(one_of_them, F.min("document.doc_id").alias("first_id"))
        .select("digest", "first_id", "one.*")
    )

    placed = _with_component(
        sets.select("digest", "first_id", "node"),
        _cluster_shingle_sets(sets, keyed, rule),
    )
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_digest = skew_join(placed, lowest, "component").select("digest", "component_id")
    findings = skew_join(
        sketches.select("document", "n_shingles", "digest").distinct(),
        of_digest,
        "digest",
        "left",
    )
    grouped = with_findings(docs, findings.drop("digest"))
    component_id = coalesce("component_id", "doc_id")
    return grouped.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def _cluster_shingle_sets(
    sets: DataFrame, keyed: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """(node, component) of every set that has a link."""
    followers = materialize_to_parquet(_pair_with_bucket_leaders(sets))
    involved = followers.select(
        explode(array("leader", "node")).alias("node")
    ).distinct()
    wanted = materialize_to_parquet(
        sets.select("node", "document").join(involved, "node")
    )
    # One text per node: repeated rows would otherwise multiply each other in the pairs.
    texts = materialize_to_parquet(
        join_index(keyed, wanted, "document").select("node", "text").distinct()
    )

    pairs = skew_join(
        followers.join(texts, "node"), texts.toDF("leader", "leader_text"), "leader"
    )
    compared = with_computed(
        pairs, rule.compare_pairs, [col("text"), col("leader_text")], "is_link boolean"
    )
    groups = find_connected_components(
        compared.where("is_link").select(
            col("leader").alias("a"), col("node").alias("b")
        )
    )

    # A circle is all followers of the leaders in one component.
    divided = _filter_multi_component_keys(_with_component(followers, groups), "leader")
    circles = materialize_to_parquet(
        _with_component(divided, groups, "leader", "circle").drop("leader").distinct()
    )
    if circles.isEmpty():
        return groups
    return find_connected_components(
        groups.toDF("a", "b").union(_link_within_candidate_groups(circles, texts, rule))
    )


def _pair_with_bucket_leaders(sets: DataFrame) -> DataFrame:
    """(leader, node) for each bucket's other members. The node with the fullest buckets leads, as the most typical."""
    members = sets.select("node", explode("bands").alias("bucket"))
    crowded = (
        members.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    company = F.sum("size").over(Window.partitionBy("node")).alias("company")
    members = materialize_to_parquet(
        skew_join(members, crowded, "bucket").select("bucket", "node", company)
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("leader")
    )
    return (
        skew_join(members, leaders, "bucket")
        .where("leader != node")
        .select("leader", "node")
        .distinct()
    )


def _link_within_candidate_groups(
    circles: DataFrame, texts: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Links between components, from comparing a circle's outsiders with all its members."""
    nodes = circles.select("node", "component").distinct().join(texts, "node")
    with_sets = materialize_to_parquet(
        with_computed(nodes, rule.list_sets, [col("text")], "set array<bigint>").drop(
            "text"
        )
    )
    shingles = with_sets.select(
        "node", "component", size("set").alias("size"), explode("set").alias("shingle")
    )
    # Only shingles that another component has too can count towards a new link.
    reduced = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node", col("size").cast("bigint").alias("size"))
        .agg(collect_list("shingle").alias("shingles"), count("*").alias("n_usable"))
        .where(rule.is_close(col("n_usable"), col("size"), col("n_usable")))
    )
    members = materialize_to_parquet(circles.join(reduced, "node"))

    smallest = members.groupBy("circle").agg(F.min("size").alias("smallest"))
    is_outsider = col("component") != col("circle")
    hopeful = skew_join(members, smallest, "circle").where(
        rule.is_close(*map(col, ("n_usable", "size", "smallest")))
    )
    load = (col("n_usable") + 100) / rows_per_slice(circles.sparkSession)
    grids = hopeful.groupBy("circle").agg(
        least(F.ceil(F.sum(when(is_outsider, load))), count_if(is_outsider)).alias(
            "n_rows"
        ),
        least(F.ceil(F.sum(load)), count("*")).alias("n_columns"),
    )
    placed = skew_join(hopeful, grids.where(col("n_rows") > 0), "circle")
    tiled = placed.select(
        "circle", "component", "size", "shingles", inline(_assign_tiles(is_outsider))
    )
    tile = "circle", "row", "column"
    return (
        repartition_for_fanout(tiled, *tile)
        .groupBy(*tile)
        .applyInArrow(lambda own: rule.compare_tile(own), EDGE_SCHEMA)
    )


def _assign_tiles(is_outsider: Column) -> Column:
    """A member goes to all tiles of one column of its circle's grid. An outsider also probes all those of one row."""

    def tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("is_probe")
        )

    own_row, own_column = (
        pmod(xxhash64("node"), col(n)) + 1 for n in ("n_rows", "n_columns")
    )
    as_member = transform(
        sequence(lit(1), "n_rows"), lambda row: tile(row, own_column, False)
    )
    as_probe = transform(
        sequence(lit(1), "n_columns"), lambda column: tile(own_row, column, True)
    )
    return when(is_outsider, concat(as_member, as_probe)).otherwise(as_member)


def _with_component(
    rows: DataFrame, groups: DataFrame, node: str = "node", name: str = "component"
) -> DataFrame:
    return skew_join(rows, groups.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    mixed = (
        rows.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("is_mixed"))
        .where("is_mixed")
    )
    return skew_join(rows, mixed.select(key), key)


@dataclass(frozen=True)
class _SimilarityRule:
    threshold: Fraction
    shingle_words: int
    n_bands: int

    def is_close(self, n_common, one_size, other_size):
        """Whether sets of these sizes are linked, in exact integers. Takes columns as well as arrays."""
        return (
            n_common * self.threshold.denominator
            >= (one_size + other_size - n_common) * self.threshold.numerator
        )

    def list_sets(self, texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, self.shingle_words)
        return [RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()]

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        sets = shingle_sets(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))
        ]
        signatures = super_min_hash(sets, self.n_bands * _SLOTS_PER_BAND)
        return sets.lengths, digests, list(band_keys(signatures, self.n_bands))

    def compare_pairs(self, *sides: pa.Array) -> list[np.ndarray]:
        ones, others = (shingle_sets(texts, self.shingle_words) for texts in sides)
        n_common = [
            len(np.intersect1d(ones[row], others[row], assume_unique=True))
            for row in range(len(ones))
        ]
        return [self.is_close(np.array(n_common), ones.lengths, others.lengths)]

    def compare_tile(self, tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["is_probe"])
        members = tile.filter(pc.invert(tile["is_probe"]))
        n_common = _intersection_sizes(
            *(_lists_to_ragged(side["shingles"]) for side in (probes, members))
        )
        is_link = self.is_close(
            n_common, probes["size"].to_numpy()[:, None], members["size"].to_numpy()
        )
        rows, columns = np.nonzero(is_link)
        return union_find(
            probes["component"].to_numpy()[rows],
            members["component"].to_numpy()[columns],
        )


def _lists_to_ragged(lists: pa.ChunkedArray) -> RaggedArray:
    return RaggedArray(
        pc.list_flatten(lists).to_numpy(),
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
    )


def _intersection_sizes(ones: RaggedArray, others: RaggedArray) -> np.ndarray:
    """The size of every intersection, as a product of membership matrices taken a few columns at a time."""
    common = np.intersect1d(ones.values, others.values)
    cells = [
        (len(sets), sets.rows, find_sorted_indices(common, sets.values))
        for sets in (ones, others)
    ]
    sizes = np.zeros((len(ones), len(others)), np.int64)
    for low in range(0, len(common), _SHINGLES_PER_MATMUL):
        high = min(low + _SHINGLES_PER_MATMUL, len(common))
        matrices = []
        for n_sets, rows, columns in cells:
            inside = (columns >= low) & (columns < high)
            matrices.append(np.zeros((n_sets, high - low), np.float32))
            matrices[-1][rows[inside], columns[inside] - low] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
