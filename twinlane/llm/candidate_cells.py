"""Process near-duplicate candidates by cell, where a cell is a pair of size-bounded blocks of documents.

Each row in a cell is a document with the ``label`` of its currently known connected component. Candidate pairs
exist only within a task, which emits at most one row per document. Most cells contain only two or three documents,
so all cells in an Arrow batch are processed together.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from twinlane.llm.minhash import MinHash
from twinlane.llm.shingle_sets import ShingleSets

CELL_KEY_COLUMNS = ["bucket", "band", "low", "high"]

# Approximate number of pairs a task prunes at once; uses a few MB of memory.
_PAIRS_PER_STEP = 30_000


def map_cells(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete cells, each sorted with its lower block first.

    The sort is a total order, so a task retried after executor loss selects the same edges.
    """
    sorted_df = rows.repartition(*CELL_KEY_COLUMNS).sortWithinPartitions(
        *CELL_KEY_COLUMNS, "block", "doc_id"
    )
    return sorted_df.mapInArrow(
        lambda batches: map(func, _rebatch_by_cell(batches)), schema
    )


def with_survivors(minhash: MinHash, cells: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows that belong to at least one candidate pair after signature-based pruning."""
    is_candidate = np.zeros(len(cells), bool)
    for pairs in _prune_candidate_pairs(minhash, cells):
        is_candidate.put(pairs, True)
    return cells.filter(is_candidate)


def confirmed_links(minhash: MinHash, cells: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidates on their full shingle sets, skipping already connected pairs. Return edges between labels."""
    labels = cells["label"].to_numpy().copy()
    shingle_sets = ShingleSets(cells["text"], minhash.shingle_words)
    edges = []
    for pairs in _prune_candidate_pairs(minhash, cells):
        for doc_pairs in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
            for left, right in doc_pairs[
                labels[doc_pairs[:, 0]] != labels[doc_pairs[:, 1]]
            ].tolist():
                if labels[left] != labels[right] and minhash.reaches_threshold(
                    *shingle_sets.overlap(left, right)
                ):
                    edges.append((labels[left], labels[right]))
                    labels[labels == labels[right]] = labels[left]
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align batches to cell boundaries, buffering the last cell because it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_start = int(_find_group_boundaries(rows, CELL_KEY_COLUMNS)[-2])
        if last_start:
            yield rows[:last_start]
        buffered = [rows[last_start:]]
    yield from filter(len, buffered)


def _find_group_boundaries(rows: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal ``names`` columns, followed by the row count."""
    keys = np.array([rows[name].to_numpy() for name in names])
    return np.r_[
        0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, len(rows)
    ]


def _generate_candidate_pairs(cells: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Pair each lower-block row with later rows of its cell's higher block (possibly the same block), in batches."""
    blocks, lows, highs = (cells[name].to_numpy() for name in ("block", "low", "high"))
    runs = _find_group_boundaries(cells, CELL_KEY_COLUMNS), _find_group_boundaries(
        cells, [*CELL_KEY_COLUMNS, "block"]
    )
    cell_ends, block_ends = (bounds[1:].repeat(np.diff(bounds)) for bounds in runs)
    right_starts = np.where(lows == highs, np.arange(len(cells)) + 1, block_ends)
    pair_counts = np.where(blocks == lows, cell_ends - right_starts, 0)

    left_rows = np.flatnonzero(pair_counts)
    batch_ids = np.cumsum(pair_counts[left_rows]) // _PAIRS_PER_STEP
    for rows in filter(
        len, np.split(left_rows, np.flatnonzero(np.diff(batch_ids)) + 1)
    ):
        counts = pair_counts[rows]
        offsets = right_starts[rows] - (np.cumsum(counts) - counts)
        yield np.column_stack(
            [rows.repeat(counts), offsets.repeat(counts) + np.arange(counts.sum())]
        )


def _prune_candidate_pairs(
    minhash: MinHash, cells: pa.RecordBatch
) -> Iterator[np.ndarray]:
    bands, labels, sizes = (
        cells[name].to_numpy() for name in ("band", "label", "n_shingles")
    )
    signatures = np.frombuffer(
        b"".join(cells["signature"].to_pylist()), np.uint8
    ).reshape(len(cells), -1)
    for pairs in _generate_candidate_pairs(cells):
        span = slice(pairs.min(), pairs.max() + 1)
        pair_sizes = sizes.take(pairs.T)
        passes_size_filter = minhash.reaches_threshold(
            np.minimum(*pair_sizes), np.maximum(*pair_sizes)
        )
        eligible_pairs = (
            pairs.compress(
                passes_size_filter & np.not_equal(*labels.take(pairs.T)), axis=0
            )
            - span.start
        )
        remaining_pairs = minhash.prune(signatures[span], eligible_pairs)
        yield minhash.first_met_in(
            bands[span], signatures[span], remaining_pairs
        ) + span.start
