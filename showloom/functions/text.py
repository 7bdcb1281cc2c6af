"""Column expressions for trimming, filling and parsing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    substring,
    when,
)

from showloom.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # btrim scans the whole string, so skip it in the common case where both ends are visible ASCII.
    text = as_column(text)
    encoded = text.cast("binary")
    is_trimmed = encoded.between(b"!", b"~") & substring(encoded, -1, 1).between(
        b"!", b"~"
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def blank_to_null(text: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return nullif(strip(text), lit(""))


def blank_to_default(text: ColumnOrName, default: str) -> Column:
    """Return the trimmed text, or `default` if it is null or blank."""
    return coalesce(blank_to_null(text), lit(default))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    text = as_column(text)
    return text.isNull() | (
        ~text.between("!", "~") & (btrim(text, lit(WHITE_SPACE)) == "")
    )


def equals_ignoring_case(text: ColumnOrName, literal: str) -> Column:
    """Check whether the untrimmed text equals `literal`, ignoring case."""
    return regexp_like(text, lit(rf"(?i)\A\Q{literal}\E\z"))


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def first_number(text: ColumnOrName, data_type: str = "long") -> Column:
    """Parse the first sequence of digits 0-9, returning null if there is none or it overflows `data_type`."""
    return regexp_extract(text, "[0-9]+", 0).try_cast(data_type)


def remove_digits(text: ColumnOrName) -> Column:
    """Remove the digits 0-9 and trim the result."""
    return strip(regexp_replace(text, "[0-9]+", ""))
