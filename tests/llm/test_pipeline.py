import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.samples import collect_by_id
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from twinlane.llm import queries
from twinlane.llm.segments import get_tokenizer_path


@pytest.fixture(scope="module")
def network(spark, corpus_dir):
    return queries.fit_quality_network(spark, corpus_dir)


def test_pipeline_matches_stages_applied_sequentially(
    spark, corpus_dir, corpus, network
):
    rule_results = collect_by_id(queries.quality_rules(spark, corpus_dir))
    contamination = collect_by_id(queries.decontamination(spark, corpus_dir))
    filtered_texts = {
        doc_id: text
        for doc_id, text in corpus.items()
        if rule_results[doc_id]["kept"] and network.probability(text.encode()) >= 0.3
    }
    expected_ids = {
        doc_id
        for doc_id, row in brute_force_near_duplicates(filtered_texts, 5).items()
        if row["kept"] and not contamination[doc_id]["contaminated"]
    }

    result = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert set(result) == expected_ids
    for doc_id, row in result.items():
        assert (row["text"] == corpus[doc_id]) == (contamination[doc_id]["n_hit"] == 0)
        assert row["piece_ids"] == tokenizer.encode(row["text"]) and row[
            "n_chars"
        ] == len(row["text"])
