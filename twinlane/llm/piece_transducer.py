"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

A text is tokenized by finding the shortest path through ``text ∘ normaliser ∘ lexicon ∘ grammar``.

* The lexicon is a trie that consumes the bytes of a piece, emits its id and returns to the start state. Each byte
  also has a fallback arc, which costs more than any encoding of the same character with regular pieces.
* For a unigram model, a piece's weight is its negative log probability, and there is no grammar.
* BPE scores are merge priorities, so they cannot be summed as path weights. However, a piece sequence is valid BPE
  output if and only if every adjacent pair is the BPE encoding of its own text. Pieces therefore have weight 0, and
  the grammar, whose state is the previous piece, assigns infinite weight to invalid pairs.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinlane.llm.piece_model import PieceType, Piece, PieceModel
from twinlane.llm.segments import flatten_to_bytes, split_segments

_UNKNOWN_PENALTY = 10.0
_INPUTS_PER_SEARCH = 16_384
_CACHE_SLOTS = 1_048_573
# A vectorised step costs about 20 scalar steps, so up to that many long inputs are searched individually.
_LONG_BYTES, _SEARCHED_ALONE = 200, 20


class PieceTransducer:
    """Compiled SentencePiece encoder. Composition is lazy: the search only creates the states it visits."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == PieceType.NORMAL
        }
        self._normaliser = model.normaliser
        self._grammar = MergeGrammar(pieces, ids) if model.merges_pairs else None
        self._lexicon = Lexicon(self._grammar.reachable if self._grammar else ids)
        self._sizes = np.array(
            [
                len(piece.text.encode()) if piece.kind == PieceType.NORMAL else 1
                for piece in pieces
            ]
        )
        self._weights = np.array(
            [0.0 if model.merges_pairs else -piece.score for piece in pieces]
        )

        self._unknown = next(
            piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == PieceType.UNKNOWN
        )
        byte_ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == PieceType.BYTE
        }
        self._fallback_ids = np.array(
            [byte_ids.get(f"<0x{byte:02X}>", self._unknown) for byte in range(256)]
        )
        is_lead_byte = np.arange(256) >> 6 != 0b10
        self._fallback_weights = is_lead_byte * (self._weights.max() + _UNKNOWN_PENALTY)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids. No arc crosses a segment boundary, so segments are searched independently."""
        segments, codes, bounds = split_segments(self._normaliser.apply(texts))
        sizes = pc.binary_length(segments).to_numpy()
        long_indices = np.flatnonzero(sizes > _LONG_BYTES)
        scalar_indices = long_indices[
            np.argsort(-sizes[long_indices])[:_SEARCHED_ALONE]
        ]
        batch_indices = np.delete(np.arange(len(segments)), scalar_indices)

        paths = [
            pa.array(
                map(self._shortest_path, segments.take(scalar_indices).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]
        for offset in range(0, len(batch_indices), _INPUTS_PER_SEARCH):
            paths.append(
                self._shortest_paths(
                    segments.take(batch_indices[offset : offset + _INPUTS_PER_SEARCH])
                )
            )
        path_indices = np.argsort(
            np.concatenate([scalar_indices, batch_indices]), kind="stable"
        )
        ordered_paths = pa.concat_arrays(paths).take(path_indices[codes])
        return pa.ListArray.from_arrays(
            ordered_paths.offsets.take(bounds), ordered_paths.values
        )

    def _shortest_path(self, data: bytes) -> list[int]:
        """Run Viterbi search on one input. The lattice has a node before each byte and one at the end."""
        is_forbidden = lru_cache(_CACHE_SLOTS // 8)(
            self._grammar.forbids if self._grammar else lambda left, right: False
        )
        distance = [0.0] + [np.inf] * len(data)
        last_piece = [self._unknown] * (len(data) + 1)
        for origin, byte in enumerate(data):
            fallback_arc = (
                origin + 1,
                self._fallback_ids.item(byte),
                self._fallback_weights.item(byte),
            )
            piece_arcs = (
                (end, piece, self._weights.item(piece))
                for end, piece in self._lexicon.pieces_at(data, origin)
            )
            for target, piece, weight in (fallback_arc, *piece_arcs):
                weight += distance[origin]
                if weight < distance[target] and not is_forbidden(
                    last_piece[origin], piece
                ):
                    distance[target], last_piece[target] = weight, piece
        path, node = [], len(data)
        while node:
            piece = last_piece[node]
            if piece != self._unknown or path[-1:] != [piece]:
                path.append(piece)
            node -= self._sizes.item(piece)
        return path[::-1]

    def _shortest_paths(self, inputs: pa.Array) -> pa.ListArray:
        """Run vectorised Viterbi search, advancing all ``inputs`` by one byte per step."""
        data, offsets = flatten_to_bytes(inputs)
        symbols = np.insert(data, offsets[1:], 0)
        starts = offsets[:-1] + np.arange(len(inputs))
        ends = starts + np.diff(offsets)
        has_next = np.ones(len(symbols), bool)
        has_next[ends] = False
        distance = np.zeros(len(symbols))
        last_piece = np.full(len(symbols), self._unknown)

        # Each active trie match began at the lattice node ``origin`` and has consumed bytes up to ``node``.
        origin = node = state = np.empty(0, np.int64)
        frontier = starts
        while len(frontier):
            distance[frontier + 1] = (
                distance[frontier] + self._fallback_weights[symbols[frontier]]
            )
            last_piece[frontier + 1] = self._fallback_ids[symbols[frontier]]

            origin = np.concatenate([frontier, origin])
            node = np.concatenate([frontier, node])
            state = self._lexicon.step(
                np.concatenate([np.full(len(frontier), Lexicon.START), state]),
                symbols[node],
            )
            node += 1
            output = self._lexicon.outputs[state]
            matched = np.flatnonzero(output >= 0)
            source = origin[matched]
            target = node[matched]
            piece = output[matched]
            weight = distance[source] + self._weights[piece]
            if self._grammar:
                weight += self._grammar.weights(last_piece[source], piece)
            np.minimum.at(distance, target, weight)
            best = np.flatnonzero(weight == distance[target])
            last_piece[target[best]] = piece[best]

            active = np.flatnonzero((state != Lexicon.DEAD) & has_next[node])
            origin = origin[active]
            node = node[active]
            state = state[active]
            frontier = frontier[has_next[frontier + 1]] + 1
        return self._trace_back(last_piece, starts, ends)

    def _trace_back(
        self, last_piece: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.ListArray:
        on_path = np.zeros(len(last_piece), bool)
        node, start = ends, starts
        while len(node):
            piece = last_piece[node]
            prev_node = node - self._sizes[piece]
            has_prev_piece = prev_node > start
            # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
            on_path[node] = ~(
                has_prev_piece
                & (piece == self._unknown)
                & (last_piece[prev_node] == self._unknown)
            )
            node = prev_node[has_prev_piece]
            start = start[has_prev_piece]
        nodes = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(nodes, starts), len(nodes))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), last_piece[nodes].astype(np.int32)
        )


class Lexicon:
    """Vocabulary trie. Each state's arcs occupy a contiguous range of a shared table, indexed by input byte."""

    DEAD, START = 0, 1

    def __init__(self, ids: Mapping[str, int]):
        arcs: list[dict[int, int]] = [{}, {}]
        final_outputs = {}
        for text, piece_id in ids.items():
            state = self.START
            for byte in text.encode():
                state = arcs[state].setdefault(byte, len(arcs))
                if state == len(arcs):
                    arcs.append({})
            final_outputs[state] = piece_id
        self.outputs = np.array(
            [final_outputs.get(state, -1) for state in range(len(arcs))]
        )

        padding = [(self.DEAD, self.DEAD)] * 256
        table, bases = list(padding), []
        for state, outgoing_arcs in enumerate(arcs):
            labels = range(
                min(outgoing_arcs, default=0), max(outgoing_arcs, default=-1) + 1
            )
            bases.append(len(table) - labels.start)
            table += [(state, outgoing_arcs.get(byte, self.DEAD)) for byte in labels]
        self._bases = np.array(bases)
        self._sources, self._targets = np.array(table + padding, np.int32).T.copy()

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        slots = self._bases[states] + symbols
        return self._targets[slots] * (self._sources[slots] == states)

    def pieces_at(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield ``(end_offset, piece_id)`` for each piece that is a prefix of ``data[start:]``."""
        state = self.START
        for offset in range(start, len(data)):
            slot = self._bases.item(state) + data[offset]
            if (
                self._sources.item(slot) != state
                or (state := self._targets.item(slot)) == self.DEAD
            ):
                return
            if (piece := self.outputs.item(state)) >= 0:
                yield offset + 1, piece


class MergeGrammar:
    """Constraints on which pieces can be adjacent in BPE output.

    Each piece has a merge history that records, for every step of encoding its own text, the score of the next merge
    and the first and last symbols. A pair is valid if, when both histories are replayed in score order, merging the
    two symbols at the boundary never takes priority.
    """

    def __init__(self, pieces: list[Piece], ids: Mapping[str, int]):
        self._size = len(pieces) + 1
        sentinel_id = len(pieces)
        steps = [(-np.inf, sentinel_id, sentinel_id)]
        self._first_step = np.zeros(len(pieces), np.int64)
        self.reachable: dict[str, int] = {}
        scores = {text: pieces[piece_id].score for text, piece_id in ids.items()}
        for text, piece_id in ids.items():
            self._first_step[piece_id] = len(steps)
            symbols = list(text)
            while True:
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                score = max(pair_scores, default=-np.inf)
                steps.append(
                    (
                        score,
                        ids.get(symbols[0], sentinel_id),
                        ids.get(symbols[-1], sentinel_id),
                    )
                )
                if score == -np.inf:
                    break
                index = pair_scores.index(score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            if len(symbols) == 1:
                self.reachable[text] = piece_id
        self._next_score, self._left_end, self._right_end = map(np.array, zip(*steps))

        merges = sorted(
            (ids[text[:split]] * self._size + ids[text[split:]], score)
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._merge_pairs, self._merge_scores = map(
            np.array, zip(*merges, (self._size**2, -np.inf))
        )
        self._memo = np.full(_CACHE_SLOTS, -1)

    def forbids(self, left: int, right: int) -> bool:
        """Return True if ``right`` cannot follow ``left`` in BPE output. Ties go to the leftmost merge."""
        left_step = self._first_step.item(left)
        right_step = self._first_step.item(right)
        while True:
            boundary_pair = self._right_end.item(
                left_step
            ) * self._size + self._left_end.item(right_step)
            index = bisect_left(self._merge_pairs.data, boundary_pair)
            boundary_score = (
                self._merge_scores.item(index)
                if self._merge_pairs.item(index) == boundary_pair
                else -np.inf
            )
            left_score = self._next_score.item(left_step)
            right_score = self._next_score.item(right_step)
            if left_score < boundary_score >= right_score:
                return True
            if left_score == right_score == -np.inf:
                return False
            left_step, right_step = (
                (left_step + 1, right_step)
                if left_score >= right_score
                else (left_step, right_step + 1)
            )

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where ``right`` may follow ``left``, else infinity. A fixed-size cache stores pairs and results."""
        pairs = left * self._size + right
        entries = self._memo[pairs % _CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = pairs[misses] << 1 | self._merge_across(
                left[misses], right[misses]
            )
            self._memo[pairs[misses] % _CACHE_SLOTS] = entries[misses]
        return np.array([0.0, np.inf])[entries & 1]

    def _merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorised version of ``forbids``."""
        merged = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left_step = self._first_step[left]
        right_step = self._first_step[right]
        while len(pending):
            boundary_pair = (
                self._right_end[left_step] * self._size + self._left_end[right_step]
            )
            index = np.searchsorted(self._merge_pairs, boundary_pair)
            boundary_score = np.where(
                self._merge_pairs[index] == boundary_pair,
                self._merge_scores[index],
                -np.inf,
            )
            left_score = self._next_score[left_step]
            right_score = self._next_score[right_step]
            merged[pending] = crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            left_first = left_score >= right_score
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
        return merged
