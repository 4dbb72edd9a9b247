"""Tests for per-group adaptive quality thresholds and the underlying quantile sketches."""

import math
import random

import numpy as np
import pytest

from allotment.llm import quantile_sketch
from allotment.llm.quality import evaluate_quality
from tests.compare import collect_sorted_tuples
from tests.inputs import frame
from tests.llm.corpora import Doc, TextGenerator, make_edge_case_df

PROSE = TextGenerator(6)


def generate_compound_words(count: int) -> str:
    return " ".join("".join(PROSE.words(3)) for _ in range(count))


EDGE_CASE_DOCS = {
    "long words where they are rare": Doc(1, generate_compound_words(80)),
    "short words where they are rare": Doc(2, PROSE.text(80), "de"),
    "long words in a tiny group of their language": Doc(
        3, generate_compound_words(80), "de", "tiny"
    ),
    "capitals where they are rare": Doc(4, PROSE.text(80).upper()),
    "capitals in a tiny language": Doc(5, PROSE.text(80).upper(), None, None),
    "prose in a tiny language": Doc(6, PROSE.text(80), None, None),
    "symbols": Doc(7, "# ".join(PROSE.words(80))),
    "counted by hand": Doc(8, "a b c d e f\n \n \n<é🍇> x\na b c d e f\n"),
    "a fifth repeats": Doc(9, "a b c d e " * 2 + " ".join(f"w{n}" for n in range(40))),
    "null": Doc(10, None),
    "fewer symbols where there are none": Doc(
        11, " ".join(f"{PROSE.text(20)}#" for _ in range(40))
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    clean_rows = [
        (PROSE.text(PROSE.random.randint(12, 150)), "en", "web") for _ in range(400)
    ]
    clean_rows += [(generate_compound_words(80), "de", "web") for _ in range(60)]
    clean_rows += [(PROSE.text(80).upper(), "en", "telegrams") for _ in range(60)]
    docs = [
        *EDGE_CASE_DOCS.values(),
        *(Doc(doc_id, *row) for doc_id, row in enumerate(clean_rows, 100)),
    ]
    rows = evaluate_quality(make_edge_case_df(spark, docs)).collect()
    assert len(rows) == len(docs)
    return {row.doc_id: row for row in rows}


def test_keeps_documents_typical_of_their_group(verdicts):
    assert all(row.kept for doc_id, row in verdicts.items() if doc_id >= 100)


@pytest.mark.parametrize(
    "name, outlier",
    [
        ("long words where they are rare", "word_length"),
        ("short words where they are rare", "word_length"),
        ("long words in a tiny group of their language", ""),
        ("capitals where they are rare", "capitals"),
        ("capitals in a tiny language", "capitals"),
        ("prose in a tiny language", ""),
        ("symbols", "symbols,non_letters"),
        ("fewer symbols where there are none", "symbols,non_letters"),
    ],
)
def test_thresholds_adapt_to_each_group(verdicts, name, outlier):
    row = verdicts[EDGE_CASE_DOCS[name].doc_id]
    assert (row.outliers, row.kept, row.base_failed) == (outlier, not outlier, False)


def test_detects_outliers_in_short_texts(spark):
    repetitive_text = "\n".join(
        ("kemo", "banura")[int(bit)] for bit in "0000100011001010"
    )
    generator = TextGenerator(7)
    docs = [
        Doc(0, repetitive_text),
        Doc(1, generator.text(10).upper()),
        Doc(2, generator.text(10)),
    ]
    docs += [Doc(doc_id, generator.text(2_000)) for doc_id in range(3, 23)]
    rejected_df = (
        evaluate_quality(make_edge_case_df(spark, docs))
        .filter("NOT kept")
        .select("doc_id", "base_failed", "outliers")
    )
    assert collect_sorted_tuples(rejected_df) == [
        (0, False, "duplicate_lines"),
        (1, False, "capitals"),
    ]


def test_thresholds_vary_smoothly_with_group_size_and_match_exact_quartiles(spark):
    generator = TextGenerator(8)
    sources = {
        "web": (600, str),
        "ninety-nine": (99, str.upper),
        "hundred": (100, str.upper),
        "few": (30, str),
    }
    rows = [
        (apply_case(generator.text(60)), "en", name)
        for name, (count, apply_case) in sources.items()
        for _ in range(count)
    ]
    rows += [
        (" ".join(word + "a" * padding for word in generator.words(60)), "en", "few")
        for padding in range(9)
    ]
    docs = [Doc(doc_id, *row) for doc_id, row in enumerate(rows)]

    def mean_word_length(doc):
        return len(doc.text.replace(" ", "")) / 60

    group_quartiles, prior_quartiles = (
        np.quantile(
            [mean_word_length(doc) for doc in group],
            [0.25, 0.5, 0.75],
            method="inverted_cdf",
        )
        for group in (docs[-39:], docs)
    )
    weight = 1 - math.exp(-((39 / 40) ** 2))
    uncertainty = weight * (1 - weight) * abs(group_quartiles[1] - prior_quartiles[1])
    q1, _, q3 = (
        weight * group_quartiles
        + (1 - weight) * prior_quartiles
        + [-uncertainty, 0, uncertainty]
    )
    upper_fence = q3 + 4 * (q3 - q1 + 1.349 * math.sqrt(60 * q3 + 1) / 60)
    expected = [(doc.doc_id,) for doc in docs if mean_word_length(doc) > upper_fence]
    assert 2 < len(expected) < 8
    assert (
        collect_sorted_tuples(
            evaluate_quality(make_edge_case_df(spark, docs)).filter("NOT kept"),
            "doc_id",
        )
        == expected
    )


def test_base_rules(verdicts):
    assert verdicts[8][1:8] == (14, 17, 2, 1, 12, True, False)
    assert (
        verdicts[9].n_words,
        verdicts[9].n_repeat_words,
        verdicts[9].base_failed,
    ) == (50, 10, False)
    assert verdicts[10][1:8] == (0, 0, 0, 0, 0, True, False)


def test_merged_sketches_stay_within_error_bound(spark):
    rng = random.Random(0)
    rows = [(n % 7, rng.lognormvariate(0, 3) * (n % 5 > 0)) for n in range(5_001)]
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(frame(spark, rows, "part INT, x DOUBLE"), ["part"], "x"),
        [],
    )
    ((count, *estimates),) = collect_sorted_tuples(
        quantile_sketch.estimate_quantiles(merged_df, [], a=0.1, b=0.25, c=0.5, d=0.99)
    )
    exact = np.quantile(
        [x for _, x in rows], [0.1, 0.25, 0.5, 0.99], method="inverted_cdf"
    )
    assert count == len(rows) and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )
