import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from twinlane.llm import components, near_duplicates, queries
from twinlane.llm.candidate_cells import CELL_KEY_COLUMNS
from twinlane.llm.components import find_connected_components
from twinlane.llm.minhash import HASHES_PER_BATCH, MinHash
from twinlane.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def brute_force_near_duplicates(texts, width):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if a
        and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min_id,
            "kept": min_id == doc_id,
        }
        for doc_id, min_id in brute_force_components(texts, edges).items()
    }


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    assert collect_by_id(
        queries.near_duplicates(spark, corpus_dir)
    ) == brute_force_near_duplicates(corpus, 2)


def test_edge_cases_match_brute_force_with_small_blocks_and_broadcast_disabled(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_IDS", -1)
    chain_words = prose(1, 400).split()
    long_text = prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "p q r s t",
        "p q r s t u",
        "v w x y",
        "v w x y z",
        long_text,
        mutate_text(long_text, 100, 0),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(mutate_text(prose(3, 100), 1 + seed % 7, seed) for seed in range(150)),
    ]
    ids = random.Random(0).sample(range(-(2**62), 2**62, 2**40), len(texts))
    texts = dict(zip(ids, texts))
    result = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(shingle_words=2), block_bytes=100_000
    )
    assert collect_by_id(result) == brute_force_near_duplicates(texts, 2)


def test_finds_pair_when_neither_document_is_a_pivot_in_any_shared_bucket(spark):
    base_text = prose(4, 200)
    minhash = MinHash(shingle_words=1)
    texts = [
        *(
            f"{base_text} {' '.join(f'own{n}w{k}' for k in range(45))}"
            for n in range(200)
        ),
        base_text,
        f"{base_text} more",
    ]
    bands = [
        np.frombuffer(minhash.sketch(text.encode())[1][: 6 * minhash.bands], "S6")
        for text in texts
    ]
    assert minhash.rows == 6 and (np.array(bands[:200]) == bands[200]).any(axis=0).all()
    result = collect_by_id(
        find_near_duplicates(make_documents_df(spark, texts), minhash)
    )
    assert [doc_id for doc_id, row in result.items() if not row["kept"]] == [201]


def test_large_near_duplicate_cluster_is_split_and_scales_linearly(spark):
    n_docs = 2000
    minhash = MinHash()
    block_bytes = 600_000
    docs = make_documents_df(
        spark, [mutate_text(prose(5, 200), 1, seed) for seed in range(n_docs)]
    )
    members_df = near_duplicates._build_bucket_members(
        near_duplicates._compute_sketches(docs, minhash), minhash, block_bytes
    )
    cell_sizes = [
        row["count"]
        for row in near_duplicates._build_pivot_cells(members_df)
        .groupBy(*CELL_KEY_COLUMNS)
        .count()
        .collect()
    ]
    assert max(cell_sizes) < n_docs / 10 and sum(cell_sizes) < 10 * n_docs
    components_df = spark.range(1, n_docs).selectExpr("id AS node", "0L AS root")
    assert near_duplicates._build_remaining_cells(
        members_df, components_df, block_bytes
    ).isEmpty()


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text, other_text = prose(6, 200), prose(7, 200)
    rows = [(5, text), (9, mutate_text(text, 1, 0))] * 2 + [
        (7, text),
        (8, other_text),
        (8, prose(8)),
    ]
    rows += [(None, text), (1, None), (2, None)]
    schema = "doc_id bigint, text string, row string, `label.kept` map<string, int>"
    docs = spark.createDataFrame([(*row, "mine", {"a": 1}) for row in rows], schema)
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert sorted((row.doc_id or 0, row.row) for row in result.collect()) == [
        (n, "mine") for n in (0, 1, 2, 5, 8)
    ]


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold, miss", [(0.8, 1e-6), (0.7, 1e-2), (0.95, 1e-9)])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold, miss):
    minhash = MinHash(threshold=threshold, miss_probability=miss)
    match_prob = threshold + (1 - threshold) / 256
    batch_pmf = [
        math.comb(HASHES_PER_BATCH, m)
        * match_prob**m
        * (1 - match_prob) ** (HASHES_PER_BATCH - m)
        for m in range(HASHES_PER_BATCH + 1)
    ]
    unpruned_mass, prune_prob = np.ones(1), 0.0
    for min_matches in minhash.least_matches:
        unpruned_mass = np.convolve(unpruned_mass, batch_pmf)
        prune_prob += unpruned_mass[:min_matches].sum()
        unpruned_mass[:min_matches] = 0
    assert (
        0 < prune_prob
        and prune_prob + (1 - threshold**minhash.rows) ** minhash.bands <= miss
    )


def test_signature_agreement_is_binomial_and_dissimilar_pairs_are_pruned():
    minhash = MinHash(shingle_words=1)

    def build_signatures(shift):
        word_ranges = [
            range(start, start + 90)
            for pair in range(400)
            for start in (pair * 1000, pair * 1000 + shift)
        ]
        return np.array(
            [
                list(minhash.sketch(" ".join(map(str, word_range)).encode())[1])
                for word_range in word_ranges
            ],
            np.uint8,
        )

    similar_signatures = build_signatures(10)
    pairs = np.arange(800).reshape(-1, 2)
    agreement = (similar_signatures[::2] == similar_signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(
        math.sqrt(0.8 * 0.2 / similar_signatures.shape[1]), rel=0.15
    )
    assert (
        len(minhash.prune(similar_signatures, pairs)) == 400
        and len(minhash.prune(build_signatures(30), pairs)) == 0
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"shingle_words": 0}, {"threshold": 0.3}]
)
def test_rejects_invalid_minhash_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)


def test_connected_components_of_chain_star_and_random_graphs_across_partitions(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(400, 900))]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    result = find_connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    ).collect()
    assert sorted(result) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_batched_contraction_keeps_edges_of_each_node_together(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_STEP", 2)
    edges = pa.table({"node": [5, 6, 6, 7], "root": [1, 2, 3, 4], "moved": [False] * 4})
    result = pa.Table.from_batches(
        list(components._contract_batches(iter(edges.to_batches(2))))
    ).to_pydict()
    assert sorted(zip(result["node"], result["root"])) == [
        (3, 2),
        (5, 1),
        (6, 2),
        (7, 4),
    ] and any(result["moved"])
