"""Synthetic training examples for the PII span classifier, for users without annotated data.

Each example is a value generated from one of the templates below and embedded in a short phrase. In a template, ``#``
is a digit, ``x`` a hex digit, ``~`` a letter, ``*`` a letter of either case or a digit, and a trailing ``!`` the Luhn
check digit. Some values are directly followed by another number so that the classifier learns span boundaries.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from allotment.llm.pii_candidates import luhn_sum


class _TemplateGroup(NamedTuple):
    """Pipe-separated value templates that are labelled ``kind`` (None for non-PII) after any of the prefix phrases."""

    kind: str | None
    phrases: str
    shapes: str


_NEUTRAL_PREFIXES = "|and then |it was |see the note. |voici |das ist |aquí |of the "
_EMAIL_PREFIXES = "email: |write to |contact |courriel : |Kontakt: |correo "
_IP_PREFIXES = "IP |host |server at |login from |adresse |client "
_CARD_PREFIXES = (
    "card |Visa |credit card number |pay with |carte |Kreditkarte |tarjeta "
)
_PHONE_PREFIXES = "phone: |call |Tel. |fax |mobile |appelez le |Telefon |llame al "
_SECRET_PREFIXES = (
    'token = "|api_key: |password=|secret |Authorization: Bearer |Kennwort: '
)
_NON_PII_PREFIXES = "order |invoice no. |serial |ticket #|tracking |ref: |ID |commande |Rechnung |pedido |ISBN |build "

_TEMPLATE_GROUPS = (
    _TemplateGroup(
        "email",
        f"{_NEUTRAL_PREFIXES}|{_EMAIL_PREFIXES}",
        "~~~~ [at] ~~~~ [dot] com|~~.~~~(at)~~~~.de|~~~#{at}~~~{dot}~~|~~~[at]~~~~.~~~",
    ),
    _TemplateGroup(
        "email",
        f"{_NEUTRAL_PREFIXES}|{_EMAIL_PREFIXES}",
        "~~~~ at ~~~~~ dot org|~~~~ @ ~~~~.com|~~~@~~~~ dot net|~~~~ AT ~~~ DOT fr",
    ),
    _TemplateGroup("email", _EMAIL_PREFIXES, "~~~~~ at ~~~~~.com|~~~.~~~~ at ~~~.org"),
    _TemplateGroup(
        None,
        _NEUTRAL_PREFIXES,
        "~~~~~ at ~~~~~.com|~~~ at www.~~~~.org|~~~~ at ~~~~.~~~~|~~ at ~~~ dot ~~~~~|~~~ @ ~~~~.~~~~",
    ),
    _TemplateGroup(
        "ip",
        f"{_NEUTRAL_PREFIXES}|{_IP_PREFIXES}",
        "2xxx:xxx:xxxx:x:xxxx:xxxx:xxx:xxxx|2xxx:xxx::xxxx|fe80::xxx:xxxx:xxxx:xxxx|2xxx:xx:x::#",
    ),
    _TemplateGroup(
        "ip",
        f"{_NEUTRAL_PREFIXES}|{_IP_PREFIXES}",
        "1##[.]##[.]#[.]1##|##.1##.##[.]#|1## dot ## dot # dot ##|##(.)#(.)##(.)1##",
    ),
    _TemplateGroup(
        None,
        f"{_NEUTRAL_PREFIXES}|{_IP_PREFIXES}|version ",
        "1#:3#:5#|#:0#:1#:2#|xx:xx:xx:xx:xx:xx|a::b|face::add|#.#.3##.#|9##.##.7##.#",
    ),
    _TemplateGroup(
        "card",
        f"{_NEUTRAL_PREFIXES}|{_CARD_PREFIXES}",
        "4##############!|5##############!|4### #### #### ###!|6###-####-####-###!",
    ),
    _TemplateGroup(
        "card",
        f"{_NEUTRAL_PREFIXES}|{_CARD_PREFIXES}",
        "37## ###### ####!|34############!|36##-######-###!|5###.####.####.###!",
    ),
    _TemplateGroup(
        "card",
        _CARD_PREFIXES,
        "4###############|5### #### #### ####|4###-####-####-####|37#############|4###########!",
    ),
    _TemplateGroup(
        None,
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "################|###############|1############|978##########|#### #### #### ####",
    ),
    _TemplateGroup(
        "phone",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "(###) ###-####|###-###-####|###.###.####|1-8##-###-####|(+##) ### ### ###",
    ),
    _TemplateGroup(
        "phone",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "0# ## ## ## ##|0#.##.##.##.##|0## #### ####|0###/######|(0##) #######|+## ##/######",
    ),
    _TemplateGroup(
        "phone",
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}",
        "+1 (###) ###-####|+## ## ####-####|+1-###-###-####|+## ### #######",
    ),
    _TemplateGroup(
        "secret",
        _SECRET_PREFIXES,
        f"{'x' * 32}|{'x' * 40}|#{'*' * 23}|~~_#{'*' * 30}|#{'*' * 42}=",
    ),
    _TemplateGroup(
        None,
        f'{_NEUTRAL_PREFIXES}|commit |sha256: |checksum = "',
        f"{'x' * 40}|~~~/~~~~~/20##/~~~~~~~-~~~~~",
    ),
    _TemplateGroup(
        "ssn", f"{_NEUTRAL_PREFIXES}|SSN: |social security number ", "###-##-####"
    ),
    _TemplateGroup("ssn", "SSN: |social security number |tax no. ", "### ## ####"),
    _TemplateGroup(None, _NON_PII_PREFIXES, "###-##-####|### ## ####|RX##############"),
    _TemplateGroup(
        "iban",
        f"{_NEUTRAL_PREFIXES}|IBAN |account |Konto ",
        f"DE## #### #### #### #### ##|FR{'#' * 25}|NL##BANK{'#' * 10}",
    ),
    _TemplateGroup(
        "phone",
        _PHONE_PREFIXES,
        "##########|###-####|6## ### ###|0##########|### ### ####|9## ## ## ##",
    ),
    _TemplateGroup(
        None,
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "#######|########|##########|############|###-####|####-#####|978-#-###-#####-#",
    ),
    _TemplateGroup(
        None,
        f"{_NEUTRAL_PREFIXES}|{_NON_PII_PREFIXES}",
        "# ### ###|## ## ## ## ## ##|### ### ###|#.#######|###.######|##.###.###|# # # # # # # #",
    ),
    _TemplateGroup(
        None,
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}|{_IP_PREFIXES}",
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|20##-1#-2# 1#|1##.1##.##.1##|##.##.#.1##",
    ),
    _TemplateGroup(
        None,
        f"{_NEUTRAL_PREFIXES}|{_PHONE_PREFIXES}|{_CARD_PREFIXES}",
        f"{'x' * 32}|~~##########~|a################f|#.################|## ### ### EUR",
    ),
)
_SUFFIXES = "|.|, and so on| for now| is the one|\n|!| merci"
_ADJACENT_NUMBERS = " 190.12.3.4| 5012 3456 7890 1234| 12 times"

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "x": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}


def _choose_by_hash(options: Column, *salt: Column | str) -> Column:
    """Select an option deterministically from a hash of the example's ``id`` and the salt."""
    return get(
        options, pmod(xxhash64("id", *map(lit, salt)), size(options)).cast("int")
    )


def _fill_placeholder(mark: Column, place: Column) -> Column:
    replacements = [
        when(mark == placeholder, _choose_by_hash(split(lit(alphabet), ""), place))
        for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
    ]
    return coalesce(*replacements, mark)


def _template_to_struct(family: _TemplateGroup) -> Column:
    return struct(
        *(
            lit(value).cast("string").alias(name)
            for name, value in family._asdict().items()
        )
    )


def generate_synthetic_examples(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` deterministic examples with columns ``doc_id, text, spans``."""

    def choose_option(options: Column, salt: str) -> Column:
        return _choose_by_hash(split(options, r"\|"), salt).alias(salt)

    template_groups = spark.range(count).select(
        "id",
        inline(
            array(
                _choose_by_hash(
                    array(*map(_template_to_struct, _TEMPLATE_GROUPS)), "family"
                )
            )
        ),
    )
    templates = template_groups.select(
        "id",
        "kind",
        choose_option(col("phrases"), "phrase"),
        choose_option(col("shapes"), "shape"),
    )
    with_values = templates.withColumn(
        "value", array_join(transform(split("shape", ""), _fill_placeholder), "")
    )
    check_digit = pmod(-luhn_sum(translate("value", "!", "0")), 10).cast("string")
    with_check_digits = with_values.withColumn(
        "value", replace("value", lit("!"), check_digit)
    )
    start = length("phrase")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return with_check_digits.select(
        col("id").alias("doc_id"),
        concat(
            "phrase",
            "value",
            choose_option(lit(f"{_SUFFIXES}|{_ADJACENT_NUMBERS}"), "ending"),
        ).alias("text"),
        when(col("kind").isNotNull(), array(span)).alias("spans"),
    )
