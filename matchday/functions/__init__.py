"""Column-level building blocks shared by the operators."""

from matchday.functions.datetimes import (
    clean_datetime,
    cleaning_branch,
    encode_timestamp,
    is_castable_datetime,
    read_datetime,
    scrub_datetime,
)
from matchday.functions.draws import draw_hash, draw_unit
from matchday.functions.labels import CATEGORY_SYNONYMS, canonical_category, status_label
from matchday.functions.rates import pct

__all__ = [
    "CATEGORY_SYNONYMS",
    "canonical_category",
    "clean_datetime",
    "cleaning_branch",
    "draw_hash",
    "draw_unit",
    "encode_timestamp",
    "is_castable_datetime",
    "pct",
    "read_datetime",
    "scrub_datetime",
    "status_label",
]
