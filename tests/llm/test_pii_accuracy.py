"""Tests for the default PII model's exact-span accuracy on held-out formats and sentences. All values are synthetic."""

import random
import re
import string

from allotment.llm.pii_accuracy import evaluate_spans
from allotment.llm.pii_examples import _TEMPLATE_GROUPS
from tests.inputs import frame

# Maps each PII kind (None for non-PII values) to its pipe-delimited sentence prefixes and value formats.
HELD_OUT_TEMPLATES = {
    "email": (
        "Questions go to |You may reach me on ",
        "~~~~_~~ [at] ~~~ [dot] io|~~~##(at)~~~~(dot)es|~~@~~~.co.uk",
    ),
    "ip": (
        "We saw a connection from |It resolves to ",
        "2xxx:xxxx::x:xx|1#[.]1#[.]1##[.]#|1#.#.1#.1##",
    ),
    "card": (
        "She gave her debit number, |Billed to ",
        "4###.####.####.####|5###-####-####-####|37## ###### #####",
    ),
    "phone": (
        "Just dial |The office is on ",
        "(###) ### ####|0### ### ####|0#-##-##-##-##|+## # ## ## ## ##",
    ),
    "secret": ("The credential is |export AUTH=", f"#{'x' * 47}|~~-#{'x' * 27}"),
    "ssn": ("His social security record shows |Employee 12, ", "1##-##-####"),
    "iban": (
        "Make the transfer to |Rent goes to ",
        f"ES## #### #### #### #### ####|AT{'#' * 18}",
    ),
    None: (
        "The SKU is |In release |The total came to ",
        "####-####|##.###.###,##|#########|20##/0#/1#|#.##.####.#",
    ),
}
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "x": "0123456789abcdef",
    "~": string.ascii_lowercase,
}
EXAMPLES_PER_KIND = 200


def generate_annotated_examples():
    rng = random.Random(3)
    for kind, (prefixes, formats) in HELD_OUT_TEMPLATES.items():
        for _ in range(EXAMPLES_PER_KIND):
            prefix = rng.choice(prefixes.split("|"))
            fmt = rng.choice(formats.split("|"))
            value = re.sub(
                "[#x~]", lambda match: rng.choice(PLACEHOLDER_ALPHABETS[match[0]]), fmt
            )
            spans = (
                [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
                if kind
                else None
            )
            yield prefix + value + rng.choice(
                ["", ".", ", as agreed", " for now"]
            ), spans


def test_precision_and_recall_on_held_out_formats(spark, record_property):
    training_formats = {
        fmt for group in _TEMPLATE_GROUPS for fmt in group.shapes.split("|")
    }
    assert not training_formats & {
        fmt for _, formats in HELD_OUT_TEMPLATES.values() for fmt in formats.split("|")
    }
    schema = "doc_id BIGINT, text STRING, spans ARRAY<STRUCT<kind STRING, start INT, end INT>>"
    rows = evaluate_spans(
        frame(
            spark,
            [(n, *row) for n, row in enumerate(generate_annotated_examples())],
            schema,
        )
    ).collect()
    record_property("accuracy", sorted(map(tuple, rows)))
    assert {row.kind: row.n_true for row in rows} == {
        kind: EXAMPLES_PER_KIND for kind in HELD_OUT_TEMPLATES if kind
    }
    assert all(
        row.recall == row.n_right / EXAMPLES_PER_KIND
        and row.precision == row.n_right / row.n_found
        for row in rows
    )
    true_positives = sum(row.n_right for row in rows)
    assert true_positives / sum(row.n_found for row in rows) > 0.85
    assert true_positives / sum(row.n_true for row in rows) > 0.75
