"""Small test corpora and helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from twinlane.llm.statements import statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces   and\ttabs \n\n end ",
    "Ärger ÄRGER ärger İi ß é é",
    "日本語のテキスト　と 🦄🦄 emoji\xa0 \x85 and\0nul",
    "it's they're 12345 3.14 <|endoftext|>  <|endoftext|>x <s> <0x41> <unk>",
    "a\nb\na\n\n \n \na \n# * $ % & | < >",
]


def prose(seed, words=80):
    """Generate sentences of synthetic words and real stop words. Different seeds share almost no bigrams."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 4 == 1:
            return rng.choice(["the", "of", "and", "to", "in"])
        synthetic_word = "".join(
            rng.choices(
                ["ka", "lo", "mir", "ten", "su", "ba", "re", "dy", "pol", "ne"], k=3
            )
        )
        return synthetic_word + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(words)))


def make_documents_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame from a list of texts or a mapping of ids to texts."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_column(df, column, key="doc_id"):
    """Collect one column as a list ordered by ``key``."""
    return [row[column] for _, row in sorted(collect_by_id(df, key).items())]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
