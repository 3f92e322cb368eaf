"""Ordered blocks: rows cut into groups of bounded size that follow the order of an id.

Several operators need the order of the documents (the next document, the first
holder of a passage) without one global sort into one task. Quantiles of the id,
at most ``COARSE`` numbers whatever the size of the data, split the rows into
even groups; each group is cut further by linear steps where more are needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COARSE = 256


@dataclass(frozen=True)
class Blocks:
    """Borders of the blocks (ascending ids), the linear steps within each, and the rows' total size."""

    borders: tuple[int, ...]
    steps: int
    rows: int
    size: int

    @property
    def count(self) -> int:
        """Blocks in all, with one more for rows without an id."""
        return len(self.borders) * self.steps + 1

    def of(self, key: Column) -> Column:
        """The block number of an id: never smaller for a larger id; a null id comes last."""
        last = F.lit(self.count - 1)
        if not self.borders:
            return last
        borders = F.array(*[F.lit(b).cast("long") for b in self.borders])
        coarse = F.greatest(F.size(F.filter(borders, lambda b: b <= key)), F.lit(1))
        block = coarse - 1
        if self.steps > 1:
            low = F.get(borders, coarse - 1).cast("double")
            high = F.coalesce(F.get(borders, coarse), F.lit(self.borders[-1] + 1)).cast("double")
            share = (key.cast("double") - low) / F.greatest(high - low, F.lit(1.0))
            step = F.floor(F.greatest(F.lit(0.0), F.least(share, F.lit(1.0))) * self.steps)
            block = block * self.steps + F.least(step, F.lit(self.steps - 1))
        return F.when(key.isNull(), last).otherwise(block).cast("int")


def ordered_blocks(df: DataFrame, key: str, text: str, block_bytes: int) -> Blocks:
    """Blocks of about ``block_bytes`` of text each, in the order of the integer column ``key``."""
    quantiles = [i / COARSE for i in range(COARSE)]
    found = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long")).alias("size"),
        F.percentile_approx(F.col(key).cast("long"), quantiles, 10_000).alias("borders"),
        F.min(F.col(key).cast("long")).alias("least"),
    ).first()
    size = found["size"] or 0
    wanted = max(1, math.ceil(size / block_bytes))
    borders = sorted({found["least"], *(found["borders"] or [])} - {None})
    every = max(1, len(borders) // wanted)
    borders = borders[::every]
    steps = max(1, math.ceil(wanted / max(1, len(borders))))
    return Blocks(tuple(borders), steps, found["rows"], size)


def fresh_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet, whatever extra columns it brings."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
