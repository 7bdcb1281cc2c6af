"""Date parsing and formatting for the catalogue. Unparseable input returns null instead of raising an error."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    find_in_set,
    lit,
    regexp_extract,
    substring,
    substring_index,
    translate,
    year,
)

from showloom.functions import ColumnOrName
from showloom.functions.text import strip

# Dates use four-digit years, which bounds the size of any table with one row per year.
FIRST_YEAR = 1
LAST_YEAR = 9999

# English month names. Three-letter abbreviations are also accepted.
_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = ",".join(name[:3] for name in _MONTHS)

_MONTH_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?+" for name in _MONTHS)
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_LONG_DATE_PATTERN = rf"(?i)\A{_PADDING_PATTERN}((?:{_MONTH_PATTERN}) ++[0-9][0-9]?+, *+{_YEAR_PATTERN}){_PADDING_PATTERN}\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9]\z"


def parse_long_date(text: ColumnOrName) -> Column:
    """Parse a long-form date such as `March 3, 2018`, `mar 3,2018` or ` MARCH  03, 2018 `."""
    # Casting the rearranged parts takes less than half the time of to_date with a format.
    date_str = regexp_extract(text, _LONG_DATE_PATTERN, 1)
    month_abbr = translate(substring(date_str, 1, 3), ascii_uppercase, ascii_lowercase)
    month = find_in_set(month_abbr, lit(_SHORT_MONTHS)).cast("string")
    day = substring_index(substring_index(date_str, ",", 1), " ", -1)
    return concat_ws("-", substring(date_str, -4, 4), month, day).try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse an ISO date such as `2018-03-03`."""
    return regexp_extract(strip(text), _ISO_DATE_PATTERN, 0).try_cast("date")


def format_date(date: ColumnOrName) -> Column:
    """Format a date as `MM-dd-yyyy`, such as `09-05-2021`."""
    return date_format(date, "MM-dd-yyyy")


def year_of(date: ColumnOrName) -> Column:
    """Extract the year as a long, matching the type of release_year."""
    return year(date).cast("long")


def month_of(date: ColumnOrName) -> Column:
    """Extract the month number (1 to 12)."""
    return F.month(date).cast("long")
