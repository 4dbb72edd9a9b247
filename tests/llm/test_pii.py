"""Tests for PII redaction: strict spans against reference regexes, and the classifier on held-out sentences.

All addresses, numbers and keys in this file are synthetic.
"""

import random
import re

import numpy as np
import pytest

from allotment.llm.boosted_trees import BoostedTrees, fit_platt_scaling, sigmoid
from allotment.llm.pii import redact_personal_data
from tests.inputs import frame
from tests.llm.corpora import EDGE_CASE_TEXTS, Doc, make_edge_case_df


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 16 <= len(extract_digits(span)) <= 19
        and passes_luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}

REDACTIONS = {
    "🍇 Mail jo.doe@example.com or +1 (202) 555-0143.": "🍇 Mail [EMAIL] or [PHONE].",
    "You can find me under kim [at] example [dot] org these days": "You can find me under [EMAIL] these days",
    "sam at example dot com reads it": "[EMAIL] reads it",
    "The request came from 2001:db8::8a2e:370:7334 at noon": "The request came from [IP] at noon",
    "Block 203[.]0[.]113[.]7 and 198.51.100.2": "Block [IP] and [IP]",
    "My Amex is 3782 822463 10005, thanks": "My Amex is [CARD], thanks",
    "4111111111111111 5555555555554444": "[CARD] [CARD]",
    "The card number is 4111 1111 1111 1112 I think": "The card number is [CARD] I think",
    "Ring us on (202) 555-0188 after six": "Ring us on [PHONE] after six",
    "Please call 2025550199.": "Please call [PHONE].",
    "Joignable au 01 99 00 12 34 le soir": "Joignable au [PHONE] le soir",
    "+4111 1111 1111 1111@example.com": "+[CARD]",
    "+1 (826) 555-4081 190.51.100.2": "[PHONE] [IP]",
    "a@b.c\ufeff+1 (826) 555-4081 3012 3456 7890 1235": "[EMAIL]\ufeff[PHONE] 3012 3456 7890 1235",
    f'so token = "{"3f9a" * 10}" it is': 'so token = "[SECRET]" it is',
    "Her SSN is 078-05-1120.": "Her SSN is [SSN].",
    "Send it to GB82 WEST 1234 5698 7654 32 today": "Send it to [IBAN] today",
}
NON_PII_TEXTS = [
    "It opened on 2021-03-14 at 12:30:45 and closed on 01.02.2023.",
    "Your order 4111111111111112 has shipped with invoice 555-0123.",
    "The town has 1 250 000 people, and pi is 3.14159265.",
    "Have a look at example.com for more.",
    "ISBN 978-3-16-148410-0, version 10.2.300.4, from 1998-2004",
    'checksum = "0123456789abcdef01234567890123456789abcd"',
]
MANY_SPANS_TEXT = "é a@b.c " * 100_000


def generate_random_texts() -> list[str]:
    rng = random.Random(11)
    parts = [
        *"@.- +_()é🍇\n1a",
        "255",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "4111 1111 1111 1111",
        "+49 30 1234",
        "9" * 12,
    ]
    return ["".join(rng.choices(parts, k=25)) for _ in range(400)] + [
        "a@b.c_d@e.f",
        "1" * 4_000,
        "a@b" + ".c" * 9_000,
    ]


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        *REDACTIONS,
        *NON_PII_TEXTS,
        *generate_random_texts(),
        *EDGE_CASE_TEXTS,
        MANY_SPANS_TEXT,
    ]
    rows = redact_personal_data(
        make_edge_case_df(spark, [Doc(*pair) for pair in enumerate(texts)])
    ).collect()
    return dict(zip(texts, sorted(rows), strict=True))


def test_strict_spans_match_reference_regexes(results):
    for text, row in results.items():
        expected = [
            (*match.span(), kind)
            for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert [span[:3] for span in row.spans if span.strict] == sorted(expected)


@pytest.mark.parametrize("text", REDACTIONS)
def test_redacts_pii(results, text):
    assert results[text].text == REDACTIONS[text]


@pytest.mark.parametrize("text", NON_PII_TEXTS + EDGE_CASE_TEXTS[:8])
def test_non_pii_text_is_unchanged(results, text):
    assert (results[text].spans, results[text].text) == ([], text or "")


def test_redacts_text_with_many_spans(results):
    assert results[MANY_SPANS_TEXT].text == "é [EMAIL] " * 100_000


def test_boosted_trees_learn_feature_interaction_and_run_as_sql(spark):
    features = np.random.default_rng(0).integers(10, size=(900, 3))
    labels = ((features[:, 0] > 6) ^ (features[:, 1] > 2)).astype(int)
    model = BoostedTrees.fit(features[:600], labels[:600])
    sql_margins = (
        frame(spark, features[600:].tolist(), "a INT, b INT, c INT")
        .selectExpr(model.as_sql("abc"))
        .collect()
    )
    assert np.ravel(sql_margins) == pytest.approx(model.margins(features[600:]))
    assert np.array_equal(np.ravel(sql_margins) > 0, labels[600:])


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
