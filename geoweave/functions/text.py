"""Text splitting rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str = "\t") -> Column:
    """Split a line on a one-character delimiter, dropping empty fields at the end.

    This is how a JVM ``String.split`` reads a line: ``a<TAB>b<TAB>`` has two
    fields, an empty line none. A trailing carriage return is a character of
    the last field, not an empty field, so it stays.
    """
    esc = sep if sep == "\t" else "\\Q" + sep + "\\E"  # a plain character is split without a regular expression
    stripped = F.rtrim(line, F.lit(sep))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1)
    )


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on single U+0020 spaces.

    A non-empty line made only of spaces gives no tokens. Otherwise trailing
    spaces are removed and every single space separates two tokens, so
    leading or doubled spaces give empty tokens and an empty line gives one
    empty token. Tabs, no-break spaces and punctuation belong to tokens.
    """
    stripped = F.rtrim(line, F.lit(" "))
    return F.when((line != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )
