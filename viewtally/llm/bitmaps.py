"""Fixed-size bitmap filters for approximate membership tests on 64-bit hashes, with no false negatives.

Each hash sets the bit indexed by its top ``num_bits`` bits. The bitmap has at most 2 ** (num_bits - 6) words
for any input size, so it is safe to collect or broadcast. Saturation only raises the false positive rate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _word_index(hash_col: Column, num_bits: int) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - num_bits + 6).alias("word")


def _bit_mask(hash_col: Column, num_bits: int) -> Column:
    bit_index = F.shiftrightunsigned(hash_col, 64 - num_bits).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _words(df: DataFrame, hash_col: Column, num_bits: int) -> DataFrame:
    return df.groupBy(_word_index(hash_col, num_bits)).agg(
        F.bit_or(_bit_mask(hash_col, num_bits)).alias("flags")
    )


def split_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, hash_col: Column, num_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose hash is definitely not in ``lookup_df`` and possible matches."""
    joined = df.select("*", _word_index(hash_col, num_bits)).join(
        F.broadcast(_words(lookup_df, hash_col, num_bits)), "word", "left"
    )
    is_candidate = (
        F.coalesce("flags", F.lit(0)).bitwiseAND(_bit_mask(hash_col, num_bits)) != 0
    )
    return joined.filter(~is_candidate).select(*df.columns), joined.filter(
        is_candidate
    ).select(*df.columns)


def choose_bitmap_bits(num_hashes: int, max_bits: int) -> int:
    """Return the number of index bits for a false positive rate of about 1%, capped at ``max_bits``."""
    return min(max(64 * num_hashes, 64).bit_length(), max_bits)


def collect_bitmap(df: DataFrame, hash_col: Column, num_bits: int) -> np.ndarray:
    words = _words(df, hash_col, num_bits).toArrow()
    bitmap = np.zeros(1 << num_bits - 6, "<i8")
    bitmap[words["word"].to_numpy()] = words["flags"].to_numpy()
    return bitmap.view(np.uint8)


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned hashes that may be present in a collected bitmap."""
    slots = (hashes >> np.uint64(62 - len(bitmap).bit_length())).view(np.int64)
    return (bitmap.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(bool)
