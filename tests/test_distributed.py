"""Test distributed primitives against brute-force results, using small slice sizes to force splitting."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein, spark_partition_id, when

from cartloom.distributed import (
    baskets,
    communities,
    distances,
    graphs,
    ordering,
    similarity,
    text_joins,
)
from cartloom.distributed.joins import skew_join, tiled_join
from cartloom.distributed.key_sets import KeySet
from cartloom.distributed.page_rank import page_rank
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.rows import make_df
from tests.support.sequential import matches_term


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key", "left")
    summary_df = joined_df.agg(F.count("*"), F.max(col("id") + col("count")))
    assert summary_df.collect()[0] == (60_000, 100_000)
    assert "skew=true" in summary_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_distributes_hot_key_across_tasks(spark, slices_of):
    slices_of(40)
    df = spark.range(900).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    pairs_df = tiled_join(df, df.toDF("other", "key"), "key").select(
        "id", "other", spark_partition_id()
    )
    partition_sizes = Counter(
        partition_id for *_, partition_id in to_sorted_rows(pairs_df)
    )
    assert (
        len({pair[:2] for pair in to_sorted_rows(pairs_df)})
        == partition_sizes.total()
        == 300 * 300 + 600
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [-(2**63), -5, 0, 1, 1, None, *(3**power for power in range(39)), 2**63 - 1],
    ],
)
def test_key_set_selects_only_matching_rows(spark, keys):
    rows = [(key,) for key in {*keys, *range(-9, 99)} - {None}]
    actual = KeySet(make_df(spark, [(key,) for key in keys], "id bigint")).pick(
        make_df(spark, rows, "id bigint")
    )
    assert_same_rows(actual, [row for row in rows if row[0] in keys])


@pytest.mark.parametrize("slice_size", [1, 25, 10_000])
def test_preceding_aggregates_are_independent_of_slice_size(
    spark, slices_of, slice_size
):
    slices_of(slice_size)
    rng = Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "é", str(position % 20)]),
            rng.choice("aB🌿"),
            position,
            rng.choice([None, None, position - 99]),
        )
        for position in range(400)
    ]
    actual = ordering.with_preceding_aggregates(
        make_df(spark, rows, "team string, tie string, place bigint, value bigint"),
        ["tie", -col("place")],
        ["team"],
        total=ordering.sum_before("value"),
        least=ordering.min_before("value"),
        last=ordering.last_before("value"),
    )
    expected, preceding_values = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1], -row[2])):
        values = preceding_values[row[0]]
        expected.append(
            (
                *row,
                sum(values),
                min(values, default=None),
                values[-1] if values else None,
            )
        )
        values.extend([] if row[3] is None else [row[3]])
    assert_same_rows(actual, expected)


def test_slices_are_balanced_with_skewed_and_duplicate_keys(spark, slices_of):
    slices_of(1000)
    df = spark.range(30_000).withColumn(
        "value", when(col("id") % 3 == 0, 0).otherwise(F.pow("id", 4).cast("bigint"))
    )
    sliced_df, is_split = ordering.with_slice(df, ["value", "id"])
    assert is_split
    assert (
        max(
            size
            for _, size in to_sorted_rows(
                sliced_df.groupBy(ordering.SLICE_COLUMN).count()
            )
        )
        < 2500
    )


def greedy_rejected_rows(rows):
    claimed_items, rejected = set(), []
    for claimant in sorted({claimant for claimant, _ in rows}):
        items = {item for owner, item in rows if owner == claimant}
        if items & claimed_items:
            rejected.append((claimant,))
        else:
            claimed_items |= items
    return rejected


def test_louvain_merges_until_modularity_stops_improving(spark):
    # Each level merges only two or three neighbours on a ring, and the optimal communities have 45 nodes.
    n_nodes = 2048
    ring_df = make_df(
        spark,
        [(node, (node + 1) % n_nodes, 1) for node in range(n_nodes)],
        "a int, b int, weight int",
    )
    labels = dict(to_sorted_rows(communities.louvain(ring_df)))
    n_internal_edges = sum(
        labels[node] == labels[(node + 1) % n_nodes] for node in range(n_nodes)
    )
    null_model_fraction = sum(
        (size / n_nodes) ** 2 for size in Counter(labels.values()).values()
    )
    assert n_internal_edges / n_nodes - null_model_fraction > 0.95


def make_mixed_graph(chain_length):
    """Return the edges of a shuffled chain, a star whose hub has the highest ID, a ring and an isolated self-loop."""
    chain = [f"c{i:03}" for i in range(chain_length)]
    Random(0).shuffle(chain)
    star = [("z", f"s{i}") for i in range(30)]
    return [
        *pairwise(chain),
        *star,
        *pairwise(["r1", "r2", "r3", "r4", "r1"]),
        ("r2", "r1"),
        ("loop", "loop"),
    ]


def shortest_distances(source, edges):
    distance_by_node, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in {
            endpoint for edge in edges if node in edge for endpoint in edge
        } - set(distance_by_node):
            distance_by_node[neighbour] = distance_by_node[node] + 1
            queue.append(neighbour)
    return distance_by_node


def test_connected_components_span_long_chains(spark):
    edges = make_mixed_graph(120)
    nodes = {node for edge in edges for node in edge} - {"loop"}
    actual = graphs.connected_components(make_df(spark, edges, "a string, b string"))
    assert_same_rows(
        actual, [(node, min(shortest_distances(node, edges))) for node in nodes]
    )


LONG_CHAIN_ON_A_HUB = [
    *pairwise(["hub", *map(str, range(400))]),
    *(("hub", f"leaf {n}") for n in range(300)),
]
DENSE_CORE_WITH_A_DETOUR = [
    *combinations("abcdefgh", 2),
    *pairwise(["a", *map(str, range(15)), "h"]),
]


@pytest.mark.parametrize(
    ("edges", "sources", "slice_size"),
    [
        (make_mixed_graph(18), ["c003", "c011", "s7", "s2", "r3", "r1", "alone"], 20),
        (LONG_CHAIN_ON_A_HUB, ["leaf 7", "300"], 200),
        (DENSE_CORE_WITH_A_DETOUR, ["3", "c"], 20),
    ],
)
def test_nearest_sources_in_small_and_large_components(
    spark, slices_of, edges, sources, slice_size
):
    slices_of(slice_size)
    nearest_by_node = {}
    for source in sources:
        for node, distance in shortest_distances(source, edges).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (distance, source)), (distance, source)
            )
    actual = distances.find_nearest_sources(
        make_df(spark, edges, "a string, b string"),
        make_df(spark, [(source,) for source in sources], "node string"),
    )
    assert_same_rows(
        actual, [(node, *nearest) for node, nearest in nearest_by_node.items()]
    )


@pytest.fixture(scope="module")
def contents():
    """Return many small baskets, a third sharing one hot item, and five overlapping ones that span several tiles."""
    rng, items = Random(0), [*range(-20, 200), 2**40]
    small_baskets = [
        {*rng.sample(items[:40], rng.randint(1, 5)), rng.choice([0, 1, 2])}
        for _ in range(150)
    ]
    return (
        small_baskets
        + [set(rng.sample(items, size)) for size in (70, 70, 100, 150, 200)]
        + [{500}]
    )


def make_baskets_df(spark, contents):
    return make_df(
        spark,
        [(key, item) for key, items in enumerate(contents) for item in items],
        "basket bigint, item bigint",
    )


def pair_counts(contents):
    return Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_do_not_truncate_large_baskets(spark, contents, min_baskets):
    expected = [
        (*pair, count)
        for pair, count in pair_counts(contents).items()
        if count >= min_baskets
    ]
    assert_same_rows(
        baskets.find_frequent_pairs(make_baskets_df(spark, contents), min_baskets),
        expected,
    )


def test_frequent_pairs_avoid_pair_explosion_on_huge_baskets(spark):
    baskets_df = make_baskets_df(
        spark, [range(100_000), range(100_000), {1, 2, 100_001}]
    )
    assert_same_rows(baskets.find_frequent_pairs(baskets_df, 3), [(1, 2, 3)])


def test_frequent_itemsets_of_all_sizes_match_brute_force(spark, contents):
    contents = contents + [{3, 4, 5, 6}] * 8
    items, expected, frequent = sorted(set().union(*contents)), [], [()]
    while frequent:
        candidates = [
            (*prefix, item)
            for prefix in frequent
            for item in items
            if not prefix or item > prefix[-1]
        ]
        counts = {
            itemset: sum(basket.issuperset(itemset) for basket in contents)
            for itemset in candidates
        }
        frequent = [itemset for itemset, count in counts.items() if count >= 8]
        expected += [
            (itemset, counts[itemset]) for itemset in frequent if len(itemset) > 1
        ]
    assert_same_rows(
        baskets.find_frequent_itemsets(make_baskets_df(spark, contents), 8), expected
    )


def test_count_neighbours_does_not_replicate_huge_basket_of_sparse_ids(spark):
    baskets_df = make_baskets_df(spark, [range(0, 100_000_000, 1000), {0, 1}])
    counts_df = baskets.count_neighbours(baskets_df).groupBy("n_neighbours").count()
    assert_same_rows(counts_df, [(1, 1), (99_999, 99_999), (100_000, 1)])


def test_neighbour_counts(spark, contents, slices_of):
    slices_of(10)
    counts = Counter(item for pair in pair_counts(contents) for item in pair)
    expected = [(item, counts[item]) for item in set().union(*contents)]
    assert_same_rows(
        baskets.count_neighbours(make_baskets_df(spark, contents)), expected
    )


def test_page_rank_matches_dense_power_iteration(spark, contents, slices_of):
    slices_of(20)
    items = sorted(set().union(*contents) | {501})
    weights = np.zeros((len(items), len(items)))
    for (a, b), count in pair_counts(contents).items():
        weights[items.index(a), items.index(b)] = weights[
            items.index(b), items.index(a)
        ] = count
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(items), 1 / len(items))
    for _ in range(3):
        scores = 0.15 / len(items) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    actual = page_rank(
        make_df(spark, [(item,) for item in items], "item bigint"),
        make_baskets_df(spark, contents),
        3,
        0.85,
    )
    assert_same_rows(actual, zip(items, scores.tolist(), strict=True))


def make_members_df(spark, sets):
    return make_df(
        spark,
        [
            (item, str(member))
            for item, members in enumerate(sets)
            for member in members
        ],
        "item bigint, member string",
    )


def test_similar_items_match_brute_force(spark, contents):
    eligible_sets = [
        (item, members) for item, members in enumerate(contents) if len(members) >= 3
    ]
    pairs = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(eligible_sets, 2)
    ]
    actual = similarity.find_similar_items(
        make_members_df(spark, contents), 3, Fraction(3, 10)
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= 0.3])


def test_similar_items_with_high_frequency_members(spark, slices_of):
    slices_of(250)
    rng = Random(0)
    sets = [
        {*rng.sample(range(12), 4), f"own {item}", f"pair {item // 2}"}
        for item in range(400)
    ]
    pairs = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
    ]
    actual = similarity.find_similar_items(
        make_members_df(spark, sets), 5, Fraction(3, 10)
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] >= 0.3])


def test_members_shared_by_all_sets_do_not_cause_candidate_explosion(spark):
    # Neighbouring sets share exactly 3 of 10 members, two of which are in all 30,000 sets.
    sets = [
        [
            "reseller",
            "tester",
            f"pair {item // 2}",
            *(f"own {item} {i}" for i in range(3 + item % 2)),
        ]
        for item in range(30_000)
    ]
    actual = similarity.find_similar_items(
        make_members_df(spark, sets), 5, Fraction(3, 10)
    )
    assert_same_rows(actual, [(item, item + 1, 0.3) for item in range(0, 30_000, 2)])


def test_wildcard_join_matches_brute_force(spark):
    rng = Random(0)
    texts = {
        "".join(rng.choices("ab%🌿", [5, 5, 1, 1], k=rng.randint(0, 14)))
        for _ in range(150)
    }
    terms = {
        "".join(rng.choices("ab%_\\🌿", [9, 9, 1, 1, 1, 1], k=rng.randint(0, 10)))
        for _ in range(400)
    }
    actual = text_joins.wildcard_join(
        make_df(spark, [(term,) for term in terms], "term string"),
        make_df(spark, [(text,) for text in texts], "text string"),
    )
    assert_same_rows(
        actual.select("term", "text"),
        [(term, text) for term in terms for text in texts if matches_term(text, term)],
    )


def test_wildcard_join_within_large_and_small_groups(spark):
    terms = [("crowded", f"{i}_") for i in range(50)] + [("quiet", "1%3"), ("idle", "")]
    texts = [
        (group, str(i))
        for group in ("crowded", "quiet", "other")
        for i in range(90, 140)
    ]
    actual = text_joins.wildcard_join(
        make_df(spark, terms, "visit string, term string"),
        make_df(spark, texts, "visit string, text string"),
        on=["visit"],
    )
    expected = [
        (group, term, text)
        for group, term in terms
        for text_group, text in texts
        if group == text_group and matches_term(text, term)
    ]
    assert_same_rows(actual.select("visit", "term", "text"), expected)


def test_edit_distance_join_matches_cross_join(spark):
    rng = Random(0)

    def add_typos(word):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "z"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    vocabulary = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 24), 300]
        for _ in range(3)
    ]
    words_df = make_df(spark, [(word,) for word in set(vocabulary)], "word string")
    terms_df = make_df(
        spark,
        [(term,) for term in {add_typos(word) for word in vocabulary * 12}],
        "term string",
    )
    expected = (
        terms_df.crossJoin(words_df)
        .withColumn("distance", levenshtein("term", "word"))
        .where("distance <= 2")
    )
    assert_same_rows(text_joins.edit_distance_join(terms_df, words_df), expected)
