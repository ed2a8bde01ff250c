"""Category label canonicalisation and status vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Synonym keys for the four commercial categories, as upper-cased, space-trimmed labels
#: (English, Dutch and French spellings).
CATEGORY_SYNONYMS: dict[str, tuple[str, ...]] = {
    "Adult": ("ADULT", "VOLWASSENE", "ADULTE"),
    "Youth": ("YOUTH", "JEUGD", "JEUNE"),
    "Senior": ("SENIOR", "SENIOREN"),
    "Invitation": ("INVITATION", "UITNODIGING"),
}

#: Category given to every label that matches no synonym, NULL and the empty string included.
UNMAPPED = "Unmapped"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def label_key(label: Column | str) -> Column:
    """The lookup key: outer U+0020 spaces removed and ASCII a-z upper-cased.

    Every other character, U+00A0 and tabs included, is kept, so look-alike letters and
    stray non-breaking spaces never map by accident.
    """
    label = F.col(label) if isinstance(label, str) else label
    return F.translate(F.trim(label, F.lit(" ")), _LOWER, _UPPER)


def canonical_category(
    label: Column | str,
    synonyms: dict[str, tuple[str, ...]] | None = None,
    default: str = UNMAPPED,
) -> Column:
    """Map a raw label to its category through ``synonyms``; ``default`` when nothing matches."""
    synonyms = CATEGORY_SYNONYMS if synonyms is None else synonyms
    key = label_key(label)
    chain = None
    for category, keys in synonyms.items():
        cond = key.isin(list(keys))
        chain = F.when(cond, F.lit(category)) if chain is None else chain.when(cond, F.lit(category))
    if chain is None:
        return F.lit(default)
    return chain.otherwise(F.lit(default))


def status_label(status: Column | str) -> Column:
    """1 -> live, 2 -> cancelled, NULL -> unclassified, any other code -> other."""
    status = F.col(status) if isinstance(status, str) else status
    return (
        F.when(status.isNull(), F.lit("unclassified"))
        .when(status == 1, F.lit("live"))
        .when(status == 2, F.lit("cancelled"))
        .otherwise(F.lit("other"))
    )
