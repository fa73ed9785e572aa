"""Tests for connected components, PageRank and co-occurrence counts against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.compare import assert_rows_equal, parse_tags
from tests.samples import make_df
from twinlane.operators.baskets import (
    count_items,
    count_neighbors,
    count_cooccurrences,
    deduplicate_baskets,
)
from twinlane.plans.content import queries
from twinlane.reports.identity import identity_clusters


def brute_force_clusters(posts):
    adjacency = defaultdict(set)
    for post in posts:
        unique_id = post.get("unique_id")
        image_src = post.get("image_src") or ""
        for identifier in [("id", unique_id)] * bool(unique_id) + [
            ("image", image_src)
        ] * image_src.startswith("http"):
            adjacency[identifier].add(post["id_index"])
            adjacency[post["id_index"]].add(identifier)
    clusters = {}
    for key in sorted(post["id_index"] for post in posts):
        visited, frontier = set(), {key} - clusters.keys()
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - visited
        members = [node for node in visited if isinstance(node, int)]
        clusters |= {member: (member, key, len(members)) for member in members}
    return clusters.values()


def brute_force_rank(posts):
    edge_weights = Counter(
        pair for post in posts for pair in permutations(parse_tags(post), 2)
    )
    out_weights = Counter()
    degrees = Counter(tag for tag, _ in edge_weights)
    for (tag, _), weight in edge_weights.items():
        out_weights[tag] += weight
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(10):
        prev_scores, scores = scores, dict.fromkeys(degrees, 0.15 / len(degrees))
        for (source, target), weight in edge_weights.items():
            scores[target] += 0.85 * prev_scores[source] * weight / out_weights[source]
    return [(tag, degrees[tag], scores[tag]) for tag in degrees]


def test_clusters_match_brute_force_on_long_chains_and_hubs(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys = random.Random(3).sample(range(-500, 500), 600)
    chain_posts = [
        dict(id_index=keys[n], unique_id=f"u{n // 2}", image_src=f"http{(n + 1) // 2}")
        for n in range(300)
    ]
    hub_posts = [
        dict(id_index=key, unique_id="", image_src="http-blank")
        for key in keys[300:598]
    ]
    isolated_posts = [
        dict(id_index=keys[598], unique_id="http-blank"),
        dict(id_index=keys[599], image_src="u1"),
    ]
    posts = chain_posts + hub_posts + isolated_posts
    assert_rows_equal(
        identity_clusters(make_df(spark, posts, "serving_posts")),
        brute_force_clusters(posts),
    )


@pytest.mark.parametrize("tile", [3, 100])
def test_counts_are_independent_of_tile_size(spark, tile):
    rng = random.Random(4)
    item_lists = [rng.sample(range(40), rng.randrange(1, 15)) for _ in range(30)]
    item_lists += [
        item_lists[0][::-1],
        *[list(range(100, 110))] * 2,
        [*range(200, 208), 1],
        [300],
        [301, 302],
    ]
    baskets_df = deduplicate_baskets(
        make_df(spark, list(enumerate(item_lists)), "basket int, items array<int>")
    )
    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(sorted(items), 2)
    )

    cooccurrences_df = count_cooccurrences(baskets_df, count_items(baskets_df), 2, tile)
    assert_rows_equal(
        cooccurrences_df, [(*pair, n) for pair, n in pair_counts.items() if n >= 2]
    )
    neighbor_counts_df = count_neighbors(baskets_df, tile)
    assert_rows_equal(
        neighbor_counts_df,
        Counter(item for pair in pair_counts for item in pair).items(),
    )


def test_large_basket_of_rare_items_is_not_exploded_into_pairs(spark):
    baskets_df = deduplicate_baskets(
        make_df(
            spark,
            [(0, list(range(200_000))), (1, [1, 2])],
            "basket int, items array<int>",
        )
    )
    assert_rows_equal(
        count_cooccurrences(baskets_df, count_items(baskets_df), 2), [(1, 2, 2)]
    )
    assert_rows_equal(
        count_neighbors(baskets_df).groupBy("n_partners").count(), [(199_999, 200_000)]
    )
