"""Separate true record boundaries from false positives by pointer jumping from the start of a file.

Each candidate holds the offset of its successor, and the true records are those reachable from
offset 0. Pointer jumping runs locally within each split and through Spark joins across splits, so
the number of rounds is logarithmic in the number of splits per file.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.workspace import materialize


def filter_reachable(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the ``file, split, offset, successor`` rows reachable from offset 0 of their file.

    Each successor must come after its candidate, and no file may exceed ``max_splits`` splits.
    """
    candidates = candidates.select("file", "split", "offset", "successor")
    exits = candidates.groupBy("file", "split").applyInArrow(
        _resolve_split_exits, candidates.schema
    )
    entries = _find_split_entries(materialize(exits), max_splits)
    flagged = candidates.join(entries, ["file", "offset"], "left")
    return flagged.groupBy("file", "split").applyInArrow(
        _filter_reachable_in_split, candidates.schema
    )


def _build_successor_pointers(split: pa.Table) -> np.ndarray:
    """Return each candidate's successor index in the sorted split, or its own index if none."""
    offsets = split["offset"].to_numpy()
    successors = split["successor"].to_numpy()
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _resolve_split_exits(split: pa.Table) -> pa.Table:
    """Replace each successor with the first offset on its chain that is not a candidate in the split."""
    split = split.sort_by("offset")
    pointers = _build_successor_pointers(split)
    for _ in range(len(split).bit_length()):
        pointers = pointers[pointers]
    return split.set_column(3, split.schema.field(3), split["successor"].take(pointers))


def _find_split_entries(exits: DataFrame, max_splits: int) -> DataFrame:
    """Return ``file, offset, entry`` for the candidates where a file's chain enters a split."""
    targets = exits.selectExpr("file", "successor AS offset").distinct()
    roots = exits.filter("offset = 0")
    nodes = roots.unionByName(exits.join(targets, ["file", "offset"], "left_semi"))
    nodes = nodes.selectExpr("file", "offset", "successor", "offset = 0 AS entry")
    for _ in range((max_splits - 1).bit_length()):
        nodes = materialize(nodes)
        reached = nodes.filter("entry").selectExpr(
            "file", "successor AS offset", "true AS hit"
        )
        next_hops = nodes.selectExpr(
            "file", "offset AS successor", "successor AS beyond"
        )
        nodes = (
            nodes.join(reached, ["file", "offset"], "left")
            .join(next_hops, ["file", "successor"], "left")
            .selectExpr(
                "file",
                "offset",
                "beyond AS successor",
                "entry OR hit <=> true AS entry",
            )
        )
    return nodes.filter("entry").select("file", "offset", "entry")


def _filter_reachable_in_split(split: pa.Table) -> pa.Table:
    split = split.sort_by("offset")
    pointers = _build_successor_pointers(split)
    is_reachable = split["entry"].is_valid().to_numpy()
    for _ in range(len(split).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return split.filter(is_reachable).select(["file", "split", "offset", "successor"])
