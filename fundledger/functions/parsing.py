"""Column expressions that turn feed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; nothing here calls Python per row. Failures give NULL
(``try_*``), which keeps jobs working with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundledger.schemas import MONEY

# All Unicode white space (tabs and no-break spaces included).
_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
          "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"
# A plain decimal number: optional sign, digits with an optional point,
# optional exponent. Currency signs, thousands separators and decimal
# commas do not match.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.trim(_col(c), F.lit(_SPACE))


def parse_feed_date(c) -> Column:
    """Date from feed text: ``yyyy-MM-dd``, else ``yyyy-MM-dd HH:mm:ss``
    (date kept), else ``MM/dd/yyyy``; impossible dates and any other text
    give NULL."""
    s = trim_unicode(c)
    return F.coalesce(
        F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd")),
        F.when(s.rlike(_ISO_DATE_TIME),
               F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))),
        F.when(s.rlike(_US_DATE), F.try_to_date(s, "MM/dd/yyyy")),
    )


def parse_amount(c) -> Column:
    """Money from feed text, rounded half up to cents; other text is NULL."""
    s = trim_unicode(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(MONEY))


def clean_account(c) -> Column:
    """Account number text: trimmed, one trailing ``.0`` removed (a number
    column read as float), empty as NULL."""
    s = F.regexp_replace(trim_unicode(c), r"\.0$", "")
    return F.when(s != "", s)


def parse_yes_no(c) -> Column:
    """``SI`` is true and ``NO`` false, after trimming and in any case."""
    s = F.upper(trim_unicode(c))
    return F.when(s == "SI", F.lit(True)).when(s == "NO", F.lit(False))


def repair_mojibake(c) -> Column:
    """Undo UTF-8 text that was read as Latin-1.

    A value whose characters all lie in U+0000..U+00FF and whose Latin-1
    bytes form valid UTF-8 becomes that UTF-8 text. Anything else, such as
    text with a euro sign or plain Latin-1 accents, is left as it is.
    """
    c = _col(c)
    narrow = ~c.rlike(r"[^\x00-\xFF]")
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(narrow, decoded), c)


def repair_mojibake_lossy(c) -> Column:
    """Like :func:`repair_mojibake`, but drops bytes that are not valid
    UTF-8 instead of keeping the value unchanged."""
    c = _col(c)
    narrow = ~c.rlike(r"[^\x00-\xFF]")
    fixed = F.regexp_replace(
        F.make_valid_utf8(F.encode(c, "ISO-8859-1").cast("string")), "�", "")
    return F.when(narrow, fixed).otherwise(c)


def clean_tax_text(c) -> Column:
    """Tax text clean-up: leftover ``Ã³`` becomes ``ó``, edges trimmed."""
    return trim_unicode(F.replace(_col(c), F.lit("Ã³"), F.lit("ó")))


def digits_only(c) -> Column:
    """Keep the digits of an identifier; no digits gives NULL."""
    s = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(s != "", s)


def month_start(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def as_double_ratio(num, den) -> Column:
    """``num / den`` in double precision; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
