"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_dataframe

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row key hash word cells precedence fingerprint score size serial end count label ids shard
    offset id spans host blocks node signatures file licence directory _salt _digest _block
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " leading and trailing ",
    "no break space \x1c\x85 here",
    "É İ ǅ J̌ ß ΟΔΟΣ é",
    "漢字かな交じり文 😀 \U0001d518",
    "nul\x00byte ▁mark▁ �",
    "<|endoftext|> a<|startoftext|>. <|ENDOFTEXT|> <s> <0x41>",
    "it's I'M ~ a~ ~. ... x.,; (y) 3.14, 10%",
    "12345 !!! ---",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic text that mixes pseudo-words with English stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to a in is that".split()
    syllables = "ka lo mi ren tu ves dor pli sa nok".split()

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(generate_word() for _ in range(words))


def replace_words(text: str, seed: int, count: int = 1) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), count):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts)))


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def brute_force_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
