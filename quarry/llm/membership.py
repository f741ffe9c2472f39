"""A fixed-size bitmap of keys, to leave rows out of a shuffle.

The bitmap is small however many keys there are, so it can be broadcast at any
size of the data. It lets some strangers through (more of them as it fills) and
never turns a key away; what passes is then matched exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 32_768  # of one row of the bitmap, as Spark's bitmap functions have it


def _place(keys: list[Column], rows: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(rows * _BITS))


def key_bitmap(df: DataFrame, *keys: str, rows: int = 256) -> DataFrame:
    """The bitmap of the keys in ``df``: at most ``rows`` rows of 4 KB."""
    place = _place([F.col(k) for k in keys], rows)
    spots = df.select(F.floor(place / _BITS).alias("_row"), (place % _BITS).alias("_bit"))
    return spots.groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def mark_possible(df: DataFrame, bitmap: DataFrame, keys: list[Column], name: str, rows: int = 256) -> DataFrame:
    """``df`` with a boolean column: whether the row's keys may be in the bitmap."""
    place = _place(keys, rows)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place % _BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.call_function("shiftright", byte, (place % 8).cast("int")) % 2 == 1, F.lit(False))
    joined = df.join(F.broadcast(bitmap), F.floor(place / _BITS) == F.col("_row"), "left")
    return joined.withColumn(name, hit).drop("_row", "_bits")
