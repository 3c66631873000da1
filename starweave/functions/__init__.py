"""Column expressions shared by every job."""

from starweave.functions.markers import MISSING_MARKERS, is_missing, present, nullify_markers
from starweave.functions.dates import (DATE_FORMATS, parse_date, strict_date_ok, date_format_class,
                                       with_calendar, iso_weekday)
from starweave.functions.amounts import AMOUNT_PATTERN, parse_amount, amount_malformed

__all__ = [
    "MISSING_MARKERS", "is_missing", "present", "nullify_markers",
    "DATE_FORMATS", "parse_date", "strict_date_ok", "date_format_class", "with_calendar",
    "iso_weekday", "AMOUNT_PATTERN", "parse_amount", "amount_malformed",
    
]
