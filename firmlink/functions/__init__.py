"""Column-level functions: name and address standardisation, Indel ratio, scores."""

from firmlink.functions.ratio import indel_ratio, lcs_col, lcs_length, ratio_from_lcs
from firmlink.functions.text import (
    LEGAL_SUFFIX_WORDS,
    clean_name,
    is_missing_double,
    simplify_address,
    strip_whitespace,
    supplier_count,
)

# Weights of the record match score and the default link threshold.
NAME_WEIGHT = 0.7
ADDRESS_WEIGHT = 0.3
LINK_THRESHOLD = 0.85


def record_score(name_ratio, address_ratio, name_weight=NAME_WEIGHT, address_weight=ADDRESS_WEIGHT):
    """Weighted record score in double arithmetic: name_weight*name + address_weight*address."""
    from pyspark.sql import functions as F

    return F.lit(float(name_weight)) * name_ratio + F.lit(float(address_weight)) * address_ratio


__all__ = [
    "ADDRESS_WEIGHT",
    "LEGAL_SUFFIX_WORDS",
    "LINK_THRESHOLD",
    "NAME_WEIGHT",
    "clean_name",
    "indel_ratio",
    "is_missing_double",
    "lcs_col",
    "lcs_length",
    "ratio_from_lcs",
    "record_score",
    "simplify_address",
    "strip_whitespace",
    "supplier_count",
]
