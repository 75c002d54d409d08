"""Joins of a lookup table whose size is known before the join is planned.

The smaller side is first written to the shared work folder, which fixes its
content and its size in bytes. Spark then broadcasts it if its own threshold
allows; otherwise the join shuffles, and adaptive execution splits any
partition that a hot key makes too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from accesslens.session import materialize


def sized_join(
    big: DataFrame, small: DataFrame, on, how: str = "left", written: bool = False, name: str = "lookup"
) -> DataFrame:
    """Joins ``small`` onto ``big``; ``written`` says that ``small`` is a written table already."""
    if not written:
        small = materialize(small, big.sparkSession, name)
    return big.join(small, on=on, how=how)
