"""Column expressions shared by every job: parsing, cleansing and currency."""

from tenderlake.functions.parse import (
    clean_code,
    code_segment,
    currency_factor,
    parse_date,
    parse_number,
    usd_only_factor,
)
from tenderlake.functions.segments import SEGMENT_NAMES

__all__ = [
    "SEGMENT_NAMES",
    "clean_code",
    "code_segment",
    "currency_factor",
    "parse_date",
    "parse_number",
    "usd_only_factor",
]
