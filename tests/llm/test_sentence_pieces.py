import random
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents_df,
    prose,
)
from twinlane.llm import piece_transducer, queries
from twinlane.llm.piece_model import read_model
from twinlane.llm.piece_transducer import PieceTransducer
from twinlane.llm.segments import get_tokenizer_path
from twinlane.llm.sentence_pieces import PieceDecoder, decode_pieces, encode_pieces

MODEL_PATH = get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    "▁mark ▁ in▁ text▁",
    "ﬁne ＡＢＣ ①​ x",
    "-" * 333,
    " " * 77,
    *map(prose, range(20)),
]


@pytest.fixture(scope="module")
def transducer():
    return PieceTransducer(read_model(MODEL_PATH))


def encode(transducer, texts):
    """Encode texts to piece ids, asserting that batched and per-input search give the same result."""
    batch = pa.array([text.encode() for text in texts], pa.binary())
    results = []
    for per_input_threshold in (0, 10**6):
        with patch.multiple(
            piece_transducer, _LONG_BYTES=0, _SEARCHED_ALONE=per_input_threshold
        ):
            results.append(transducer.encode_batch(batch).to_pylist())
    assert results[0] == results[1]
    return results[0]


def write_model_variant(tmp_path, extra_fields):
    """Write a copy of the model with appended protobuf fields that override its settings, and return its path."""
    path = tmp_path / "variant.model"
    path.write_bytes(Path(MODEL_PATH).read_bytes() + extra_fields)
    return str(path)


def test_query_matches_reference_tokenizer_and_round_trips(spark, corpus_dir, corpus):
    result = collect_by_id(queries.sentence_pieces(spark, corpus_dir))
    assert {doc_id: row["piece_ids"] for doc_id, row in result.items()} == dict(
        zip(corpus, REFERENCE_TOKENIZER.encode(list(corpus.values())))
    )
    assert all(
        row["round_trip"] and row["decoded"] == corpus[doc_id]
        for doc_id, row in result.items()
    )


def test_encodes_and_decodes_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 2000) * 700, "ab" * 150_000]
    result = decode_pieces(
        encode_pieces(make_documents_df(spark, texts), MODEL_PATH), MODEL_PATH
    )
    for doc_id, row in collect_by_id(result).items():
        assert row["piece_ids"] == REFERENCE_TOKENIZER.encode(texts[doc_id] or "")
        assert row["decoded"] == (texts[doc_id] or "")


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" ▁aeinrst.-=\n"), max_size=6))
def test_shortest_path_encoding_matches_reference_bpe(transducer, texts):
    assert encode(transducer, texts) == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


def test_unigram_model_selects_most_probable_segmentation(tmp_path):
    path = write_model_variant(tmp_path, b"\x12\x02\x18\x01")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    words = prose(3, 300).split()
    scores = {
        tokenizer.id_to_piece(piece_id): tokenizer.get_score(piece_id)
        for piece_id in range(259, len(tokenizer))
    }

    def compute_best_score(text):
        split_points = (end for end in range(1, len(text) + 1) if text[:end] in scores)
        return max(
            (
                scores[text[:end]] + compute_best_score(text[end:])
                for end in split_points
            ),
            default=0,
        )

    encoded = encode(PieceTransducer(read_model(path)), words)
    assert tokenizer.decode(encoded) == words
    assert [sum(map(tokenizer.get_score, ids)) for ids in encoded] == [
        compute_best_score(f"▁{word}") for word in words
    ]
    assert encoded != REFERENCE_TOKENIZER.encode(words)


def test_applies_normalization_rules_and_collapses_whitespace(tmp_path):
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path = write_model_variant(tmp_path, normalizer.serialized_model_proto())
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    model = read_model(path)
    encoded = encode(PieceTransducer(model), TEXTS)
    assert encoded == tokenizer.encode(TEXTS) != REFERENCE_TOKENIZER.encode(TEXTS)
    decoded = PieceDecoder(model).decode_batch(pa.array(encoded)).to_pylist()
    assert decoded == [tokenizer.decode(ids) for ids in encoded]


def test_decoding_random_ids_matches_reference_tokenizer():
    rng = random.Random(0)
    id_pool = [0, 259, 28705, *range(3, 259), *rng.sample(range(259, 32000), 200)]
    id_lists = [
        [1] * rng.randrange(2) + rng.choices(id_pool, k=rng.randrange(1, 8)) + [2]
        for _ in range(2000)
    ]
    assert PieceDecoder(read_model(MODEL_PATH)).decode_batch(
        pa.array(id_lists)
    ).to_pylist() == REFERENCE_TOKENIZER.decode(id_lists)


def test_decoding_handles_null_empty_and_invalid_id_lists(spark):
    rows = list(enumerate([None, [], [272, None], [272, 32000], [-1], [272]]))
    result = decode_pieces(
        spark.createDataFrame(rows, "doc_id bigint, piece_ids array<bigint>"),
        MODEL_PATH,
    )
    assert collect_column(result, "decoded") == [None, "", None, None, None, "the"]


def test_rejects_unsupported_word_model(tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        read_model(write_model_variant(tmp_path, b"\x12\x02\x18\x03"))
