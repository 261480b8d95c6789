"""Set operators over frames with the same columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, matched by name; repeats are kept."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
