"""Column expressions that take a packed region string apart.

A region string packs one to five place names separated by ``;`` in no fixed
order, e.g. ``"02134; MA; Boston-Cambridge; Suffolk County; Boston"``.  Each
field is recognised by content, and each extractor returns the first matching
token from the left, or null.  All of these are built-in expressions, so they
run inside the JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 59 state and territory codes a region string may carry: the 50 states,
# the District of Columbia, and AS, FM, GU, MH, MP, PR, PW, VI.
STATE_CODES = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA", "MD",
    "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH",
    "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
    "DC",
    "AS", "FM", "GU", "MH", "MP", "PR", "PW", "VI",
)

# White space of any kind, as Python's str.strip() removes it: ASCII controls
# \t \n \v \f \r, the separators U+001C..U+001F, NEL U+0085 and every Unicode
# space or line/paragraph separator (category Z).  Written so that Java and RE2
# regular expressions read it the same way.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# First run of five ASCII digits, anywhere: "1234567" -> "12345", zip+4 -> zip.
ZIP_PATTERN = "[0-9]{5}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def region_tokens(c: Column | str, sep: str = ";") -> Column:
    """Split at every separator and strip each piece; order and empty pieces are kept.

    Null input gives null.  The token count is always the separator count plus one.
    """
    return F.transform(F.split(_col(c), sep, -1), strip_space)


def zip_code(c: Column | str) -> Column:
    """The first five consecutive ASCII digits in the string, as text; null if none."""
    return F.regexp_substr(_col(c), F.lit(ZIP_PATTERN))


def state_token(tokens: Column | str, codes: tuple[str, ...] = STATE_CODES) -> Column:
    """First token exactly equal to a state code (case-sensitive), else null."""
    return F.get(F.filter(_col(tokens), lambda t: t.isin(*codes)), 0)


def county_token(tokens: Column | str) -> Column:
    """First token whose lower-cased text contains 'county', returned as is, else null.

    Parishes and boroughs are not counties here.
    """
    return F.get(F.filter(_col(tokens), lambda t: F.lower(t).contains("county")), 0)
