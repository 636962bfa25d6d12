"""Column expressions built only from Spark's built-in functions.

Every helper takes and returns ``Column`` objects, so they stay inside
whole-stage code generation and compose with any DataFrame.
"""

from ledgerline.functions.numbers import finite_number, whole_number, normalize_cik, non_negative_number
from ledgerline.functions.dates import (
    yyyymmdd_date, filing_date, quarter_label, quarter_bounds, in_quarter, batch_of_date,
    timestamp_ntz_literal, period_text_may_fall_in,
)
from ledgerline.functions.keys import surrogate_key, SURROGATE_NULL
from ledgerline.functions.buckets import width_bucket
from ledgerline.functions.geo import haversine_distance
from ledgerline.functions.urls import url_host, url_path, url_parameter
from ledgerline.functions.text import slugify, name_matches

__all__ = [
    "finite_number", "whole_number", "normalize_cik", "non_negative_number",
    "yyyymmdd_date", "filing_date", "quarter_label", "quarter_bounds", "in_quarter",
    "batch_of_date", "timestamp_ntz_literal", "period_text_may_fall_in", "SURROGATE_NULL",
     "haversine_distance",
    "name_matches",
]
