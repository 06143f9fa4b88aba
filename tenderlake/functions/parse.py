"""Lenient parsers for the staged text columns.

Staging keeps every value as text. The warehouse types them late and leniently:
anything that does not parse becomes NULL instead of failing the job. All
functions return JVM-side Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional point (or a leading
# point), and an optional exponent. Anything else (thousand separators, a
# decimal comma, words, blanks) is not a number. \z anchors at the true end,
# because $ would also accept a trailing newline.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Sixteen ASCII digits exactly.
CODE_PATTERN = r"^[0-9]{16}\z"

# Date layouts tried in order: ISO with '-' or '/' on the first ten characters
# (which drops any time of day), then day/month/year on the whole text.
ISO_DATE_FORMATS = ("yyyy-M-d", "yyyy/M/d")
DMY_DATE_FORMAT = "d/M/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Text to date: ISO on the first 10 characters, else d/M/yyyy, else NULL.

    Impossible dates such as 31/02/2026 or 0000-00-00 give NULL. A layout is only
    tried where its separator stands in the right place: a failed try costs many
    times a successful one.
    """
    c = _col(c)
    head = F.substring(c, 1, 10)
    dashed, slashed = ISO_DATE_FORMATS
    return F.coalesce(
        F.when(F.instr(head, "-") > 0, F.try_to_date(head, dashed)),
        F.when(F.instr(head, "/") > 4, F.try_to_date(head, slashed)),
        F.when(F.instr(c, "/") > 0, F.try_to_date(c, DMY_DATE_FORMAT)),
    )


def parse_number(c: str | Column) -> Column:
    """Plain decimal text to double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def clean_code(c: str | Column) -> Column:
    """Trimmed product code cut to 16 characters, kept only if 16 digits."""
    cut = F.substring(F.trim(_col(c)), 1, 16)
    return F.when(cut.rlike(CODE_PATTERN), cut)


def code_segment(clean: str | Column) -> Column:
    """Segment (first two digits) of a clean code, as an integer."""
    return F.substring(_col(clean), 1, 2).cast("int")


def currency_factor(currency: str | Column, fx_rate: str | Column) -> Column:
    """Factor that turns an amount into colones.

    1 for CRC; otherwise the row's parsed rate (colones per dollar), also when
    the currency is missing. A missing or unparseable rate gives NULL.
    """
    return F.when(_col(currency) == "CRC", F.lit(1.0)).otherwise(parse_number(fx_rate))


def usd_only_factor(currency: str | Column, fx_rate: str | Column) -> Column:
    """Stricter conversion policy: CRC as is, USD at a positive rate, else NULL."""
    rate = parse_number(fx_rate)
    cur = _col(currency)
    return F.when(cur == "CRC", F.lit(1.0)).when((cur == "USD") & (rate > 0), rate)
