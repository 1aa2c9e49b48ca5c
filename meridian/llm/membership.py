"""Telling rows that cannot matter from the others before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Each key marks three bits, taken from different parts of its hash.
_PARTS = (0, 18, 37)


def may_be_among(keys: DataFrame, column: str, bits: int = 1 << 27) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be among ``keys``: true for all that are, and for few others.

    The keys mark bits of a map whose size never grows (16 MB by default; ``bits`` is a power of two up to that).  With
    as many keys as bits nearly everything passes, so a join still has to decide; it only gets fewer rows to shuffle.
    """
    places = F.explode(F.array(*[F.shiftrightunsigned(column, part).bitwiseAND(F.lit(bits - 1)) for part in _PARTS])).alias("bit")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))
    words = keys.select(places).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(mark).alias("marks")).toArrow()
    marks = np.zeros(bits // 64, np.int64)
    marks[words["word"].to_numpy()] = words["marks"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(marks.view(np.uint64))

    @F.arrow_udf("boolean")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in batches:
            known, found = hashes.to_numpy(zero_copy_only=False).view(np.uint64), np.ones(len(hashes), bool)
            for part in _PARTS:
                bit = known >> np.uint64(part) & np.uint64(bits - 1)
                found &= shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1
            yield pa.array(found)

    return marked
