import random
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import prose
from twinlane.llm import candidate_cells
from twinlane.llm.candidate_cells import CELL_KEY_COLUMNS, confirmed_links, map_cells
from twinlane.llm.minhash import HASHES_PER_BATCH, MinHash
from twinlane.llm.shingle_sets import ShingleSets
from twinlane.llm.tasks import distribute_library

NON_BLANK_TEXTS = (
    st.text("aAbéÉ\0\x1c\x85\xa0  \t\n\v\f\r", max_size=30)
    .map(str.encode)
    .filter(bytes.split)
)


@settings(deadline=None)
@given(st.lists(NON_BLANK_TEXTS, min_size=1, max_size=6), st.integers(1, 5))
def test_shingle_overlap_matches_python_sets(texts, width):
    word_lists = [text.lower().split() for text in texts]
    expected_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in word_lists
    ]
    shingle_sets = ShingleSets(pa.array([b"sliced off", *texts])[1:], width)
    for (left, a), (right, b) in product(enumerate(expected_sets), repeat=2):
        assert shingle_sets.overlap(left, right) == (len(a & b), len(a | b))


@pytest.mark.parametrize("batch_rows, step", [(1, 1), (7, 5), (1000, 30_000)])
def test_generates_each_candidate_pair_once_for_any_batch_and_step_size(
    monkeypatch, batch_rows, step
):
    monkeypatch.setattr(candidate_cells, "_PAIRS_PER_STEP", step)
    rng = random.Random(0)
    keys = [
        (bucket, 3, *blocks)
        for bucket in (-(2**63), *range(20), 2**63 - 1)
        for blocks in ((0, 0), (0, 1), (1, 1))
    ]
    rows = sorted(
        (*key, rng.choice(key[2:]))
        for key in keys
        for _ in range(rng.choice([1, 2, 3, 12]))
    )
    table = pa.table(
        [*map(list, zip(*rows)), list(range(len(rows)))],
        names=[*CELL_KEY_COLUMNS, "block", "doc_id"],
    )
    actual_pairs = [
        tuple(pair)
        for cells in candidate_cells._rebatch_by_cell(
            iter(table.to_batches(batch_rows))
        )
        for pairs in candidate_cells._generate_candidate_pairs(cells)
        for pair in cells["doc_id"].to_numpy()[pairs].tolist()
    ]
    assert actual_pairs == [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(rows), 2)
        if a[:4] == b[:4] and (a[4], b[4]) == a[2:4]
    ]


def test_pruning_and_first_shared_band_match_brute_force():
    rng, minhash = np.random.default_rng(0), MinHash()
    signatures = (
        rng.random((40, HASHES_PER_BATCH * len(minhash.least_matches))) < 0.22
    ).astype(np.uint8)
    pairs = np.array(list(combinations(range(40), 2)))
    bands = rng.integers(0, 12, 40)
    matches = signatures[pairs[:, 0]] == signatures[pairs[:, 1]]

    keep_mask = (
        matches.cumsum(axis=1)[:, HASHES_PER_BATCH - 1 :: HASHES_PER_BATCH]
        >= minhash.least_matches
    ).all(axis=1)
    assert (
        0 < keep_mask.mean() < 1
        and minhash.prune(signatures, pairs).tolist() == pairs[keep_mask].tolist()
    )

    shared_bands = (
        matches[:, : minhash.bands * minhash.rows]
        .reshape(len(pairs), -1, minhash.rows)
        .all(axis=2)
    )
    is_new = ~(shared_bands & (np.arange(minhash.bands) < bands[pairs[:, :1]])).any(
        axis=1
    )
    assert (
        0 < is_new.mean() < 1
        and minhash.first_met_in(bands, signatures, pairs).tolist()
        == pairs[is_new].tolist()
    )


def test_confirmed_links_are_independent_of_row_order(spark):
    distribute_library(spark)
    minhash = MinHash()
    texts = [f"{prose(1, 200)} end{doc_id}".encode() for doc_id in range(10)]
    rows = [
        (0, 0, 0, 0, 0, doc_id, doc_id, *minhash.sketch(text), text)
        for doc_id, text in enumerate(texts)
    ]

    def collect_edges(input_rows):
        cells_df = spark.createDataFrame(
            input_rows,
            [
                *CELL_KEY_COLUMNS,
                "block",
                "doc_id",
                "label",
                "n_shingles",
                "signature",
                "text",
            ],
        )
        return sorted(
            map_cells(
                cells_df, partial(confirmed_links, minhash), "node bigint, root bigint"
            ).collect()
        )

    edges = collect_edges(rows)
    assert len(edges) == 9 and edges == collect_edges(rows[::-1])
