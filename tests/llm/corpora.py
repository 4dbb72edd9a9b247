"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.inputs import frame

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size kept group words spans start digest labels class_id uses count place contaminated".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  padded   words\t\there \n",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE}wide\x85next \x1c sep\x00nul",
    "🍇🍇 Émile ÉMILE émile İstanbul 東京 привет",
    "It's we're  <|endoftext|> don't.\n\n\nA, b.  c\n d 12.5, x",
    "x" * 20_000,
    "again " * 300,
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


class TextGenerator:
    """Generate random text with a skewed word frequency distribution."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        syllables = "ba ke li mo nu ra se ti vo zu an el".split()
        self._words = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 4)))
            for _ in range(3_000)
        ]

    def words(self, num_words: int) -> list[str]:
        return [
            self._words[int(len(self._words) * self.random.random() ** 3)]
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[self.random.randrange(len(words))] = (
                f"edit{self.random.randrange(10**6)}"
            )
        return " ".join(words)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens: list[str], size: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    }


def make_docs(texts: list[str | None], seed: int = 0) -> list[Doc]:
    """Build documents with unique random ids, which may be negative or very large."""
    ids = random.Random(seed).sample([*range(-20, 3 * len(texts)), 2**62], len(texts))
    return [Doc(doc_id, text) for doc_id, text in zip(ids, texts)]


def make_edge_case_df(
    spark: SparkSession, docs: list[Doc], repeats: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame of ``docs`` with extra columns that collide with internal column names.

    If ``repeats`` is set, add rows that must not affect results: an exact duplicate, a duplicate id with null text,
    and a null id.
    """
    non_empty_docs = [doc for doc in docs if doc.text]
    extra_docs = (
        [
            non_empty_docs[0],
            non_empty_docs[-1]._replace(text=None),
            Doc(None, non_empty_docs[0].text),
        ]
        if repeats and non_empty_docs
        else []
    )
    df = frame(spark, [*docs, *extra_docs], SCHEMA).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))
