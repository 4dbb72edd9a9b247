"""Column expressions for parsing request lines and normalizing IDs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, btrim, lit, split, translate

SEPARATOR = "\t"

# Padding is the space and every control character below it. No-break and other Unicode spaces are treated as data.
_PADDING = "".join(map(chr, range(ord(" ") + 1)))

# Characters that often end up in an ID by accident: space, no-break space and double quote.
_IGNORED_ID_CHARS = ' \N{NO-BREAK SPACE}"'


def tokens(line: Column | str) -> Column:
    """Split a line into non-empty tab-separated tokens. Quotes, commas and spaces have no special meaning."""
    return array_remove(split(line, SEPARATOR), "")


def strip_padding(token: Column | str) -> Column:
    """Strip leading and trailing padding from a token. The result may be empty."""
    return btrim(token, lit(_PADDING))


def normalize_id(raw_id: Column | str) -> Column:
    """Lowercase ASCII letters and remove ignored characters, so that variants of an ID compare equal."""
    return translate(
        raw_id, string.ascii_uppercase + _IGNORED_ID_CHARS, string.ascii_lowercase
    )
