"""Set signatures made of 64-bit masks, which let a join prune dissimilar sets without reading their elements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmask_aggregates(element_hash: Column, mask_cols: Sequence[str]) -> list[Column]:
    """Build one aggregate per mask column. Each element's hash sets a single bit in one of the masks."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), element_hash.bitwiseAND(63).cast("int")
    )
    mask_index = F.pmod(F.shiftright(element_hash, 6), F.lit(len(mask_cols)))
    return [
        F.bit_or(F.when(mask_index == index, bit).otherwise(0)).alias(name)
        for index, name in enumerate(mask_cols)
    ]


def missing_count_lower_bound(
    left_masks: Sequence[str], right_masks: Sequence[str]
) -> Column:
    """Return a lower bound on the size of the set difference, left minus right. Hash collisions can only lower it."""
    return sum(
        F.bit_count(F.col(left).bitwiseAND(F.bitwise_not(right)))
        for left, right in zip(left_masks, right_masks)
    )
