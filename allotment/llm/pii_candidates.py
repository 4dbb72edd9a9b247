"""Extract candidate PII spans and compute their classification features, using only built-in SQL functions.

Strict generators match standard formats, which need no classification. Loose generators match possible variants of the
same four kinds and the extra kinds. Their matches include false positives such as dates and order numbers, and may overlap.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    forall,
    inline,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    transform,
    when,
)

# PII kinds with a standard format. The extra kinds are keys and passwords, US social security numbers, and bank account numbers.
PII_KINDS = ("email", "ip", "card", "phone")
EXTRA_PII_KINDS = ("secret", "ssn", "iban")

CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    kind: str
    pattern: str
    strict: bool = False


_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
_NUMBER_END_PATTERN = r"(?![0-9]|[./-][0-9])"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long character runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}(?:[a-z0-9-]++{_DOT_PATTERN}){{1,5}}[a-z]{{2,12}}\b",
    ),
    CandidateGenerator(
        "ip", rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        rf"(?<![0-9+])\(?\+?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}}{_NUMBER_END_PATTERN}",
    ),
    # Non-greedy variant of the previous pattern, for a phone number followed by another number.
    CandidateGenerator(
        "phone",
        rf"(?<![0-9+])\(?\+?[0-9](?:[ ()./-]{{0,2}}[0-9]){{9,14}}?{_NUMBER_END_PATTERN}(?= [0-9])",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"
    ),
    CandidateGenerator(
        "ssn",
        rf"(?<![0-9-])[0-9]{{3}}([ -])[0-9]{{2}}\1[0-9]{{4}}{_NUMBER_END_PATTERN}",
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
)

# Context keywords for each PII kind in English, French, German and Spanish, then keywords that indicate non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|écri|schreib|kontakt|correo",
    "ip": "ip|host|server|serveur|servidor|address|adresse|client|login|connect",
    "card": "card|visa|mastercard|amex|credit|debit|pay|carte|(kredit)?karte|tarjeta",
    "phone": "phone|t[eé]l|call|mobil|cell|fax|dial|appel|ruf|handy|llam|móvil",
    "secret": "token|secret|(api)?key|passw|pwd|bearer|auth|credential|mot de passe|kennwort|contraseña",
    "ssn": "ssn|social security|tax",
    "iban": "iban|account|bank|transfer|compte|konto|cuenta",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|version|build|release|ref|ticket|tracking|item|sku|total|price|date|id\\b|"
    "checksum|commit|digest|hash|sha|commande|facture|bestell|rechnung|pedido|factura"
)
_UNITS_PATTERN = r"%|€|\$|(usd|eur|km|kg|ms|bytes|people|units|views)\b"
_COMMON_TLDS = "com|org|net|edu|gov|io|info|eu|uk|de|fr|es"
_DATE_PATTERN = r"^((19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](19|20)\d\d|(19|20)\d\d ?- ?(19|20)\d\d)(?!\d)"


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string. The sum of a valid card number is a multiple of 10."""
    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    weighted = transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )


def _extract_digits() -> Column:
    return regexp_replace("span", "[^0-9]+", "")


def _extract_numbers() -> Column:
    return regexp_extract_all("span", lit("[0-9]+"), 0)


def _has_valid_octets() -> Column:
    return forall(
        _extract_numbers(),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _select_by_kind(**values: Column) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _is_valid() -> Column:
    """Check whether a strict generator's match is a valid value for its kind."""
    n_digits = length(_extract_digits())
    is_card = n_digits.between(16, 19) & (luhn_sum(_extract_digits()) % 10 == 0)
    return _select_by_kind(
        email=lit(True),
        ip=_has_valid_octets(),
        card=is_card,
        phone=n_digits.between(8, 15),
    )


def _matches(generator_index: int, generator: CandidateGenerator) -> Column:
    """Return the generator's matches in ``text``, each with its context and its distance from the previous match."""
    text = col("text")

    def build_match_structs(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(generator.pattern), 0),
            lambda span, i: struct(
                lit(generator_index).alias("generator"),
                lit(generator.kind).alias("kind"),
                lit(generator.strict).alias("strict"),
                i.alias("match_no"),
                length(gaps[i]).alias("gap"),
                span.alias("span"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    # Wrap the split in a single-element array so that it is evaluated once rather than once per match.
    matches = transform(array(split(text, generator.pattern)), build_match_structs)[0]
    return when(text.rlike(generator.pattern), matches).otherwise(array())


def find_pii_candidates(texts: DataFrame) -> DataFrame:
    """Return candidates as ``doc_id, kind, strict, start, end, span, before, after``. Offsets are in code points, end exclusive."""
    may_match = col("text").rlike(r"(?i)[0-9@]|[ \[({]at[ \])}]|:[a-f]{0,4}:")
    matches = concat(
        *(
            _matches(index, generator)
            for index, generator in enumerate(CANDIDATE_GENERATORS)
        )
    )
    running_window = Window.partitionBy("doc_id", "generator").orderBy("match_no")
    end = F.sum(col("gap") + length("span")).over(running_window).cast("int")
    with_offsets = (
        texts.filter(may_match).select("doc_id", inline(matches)).withColumn("end", end)
    )
    start = (col("end") - length("span")).alias("start")
    candidates = with_offsets.filter(~col("strict") | _is_valid())
    return candidates.select(
        "doc_id", "kind", "strict", start, "end", "span", "before", "after"
    )


def features() -> dict[str, Column]:
    """Return integer feature columns that describe a candidate's format and surrounding context."""
    span = col("span")
    before = col("before")
    after = col("after")

    def count_matches(pattern: str) -> Column:
        return regexp_count(span, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})({keywords})")

    feature_columns = {
        **{f"is_{kind}": col("kind") == kind for kind in PII_KINDS + EXTRA_PII_KINDS},
        "n_digits": length(_extract_digits()),
        "n_numbers": count_matches("[0-9]+"),
        "first_number_digits": length(regexp_extract(span, "[0-9]+", 0)),
        "last_number_digits": length(regexp_extract(reverse(span), "[0-9]+", 0)),
        "first_digit": F.ascii(_extract_digits()),
        "n_dots": count_matches(r"\."),
        "n_dashes": count_matches("-"),
        "n_colons": count_matches(":"),
        "n_brackets": count_matches(r"[\[({]"),
        "has_plus": span.contains("+"),
        "has_at_sign": span.contains("@"),
        "has_double_colon": span.contains("::"),
        "has_spelled_dot": span.rlike(r"(?i)\bdot\b"),
        "has_common_domain": span.rlike(rf"(?i)\b({_COMMON_TLDS})$"),
        "has_loose_end": span.rlike(r"(?:[0-9][./-][0-9]++|[0-9]{7}) [0-9 ]+$"),
        "has_mixed_case": span.rlike("[a-z]") & span.rlike("[A-Z]"),
        "is_date": span.rlike(_DATE_PATTERN),
        "all_octets": _has_valid_octets(),
        "passes_luhn": (col("kind") == "card")
        & (luhn_sum(_extract_digits()) % 10 == 0),
        "has_cue": _select_by_kind(
            **{
                kind: is_preceded_by(keywords)
                for kind, keywords in _CONTEXT_KEYWORDS.items()
            }
        ),
        "has_other_cue": is_preceded_by(_NON_PII_KEYWORDS),
        "follows_number": before.rlike(r"[0-9] \z"),
        "precedes_number": after.rlike("^ [0-9]"),
        "has_unit": after.rlike(f"(?i)^ ?({_UNITS_PATTERN})"),
        "is_inside_token": before.rlike(r"(\p{L}|_|[0-9][.,-])\z")
        | after.rlike(r"^(\p{L}|_|[.,-][0-9])"),
    }
    return {name: value.cast("int") for name, value in feature_columns.items()}
