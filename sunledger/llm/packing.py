"""Pack documents into training sequences using first-fit decreasing within random groups.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups
regardless of their source, and each group is packed by its own task in a single streaming pass.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    rpad,
    when,
    xxhash64,
)

from sunledger.llm import arrays, tokens
from sunledger.llm.corpus import count_documents_and_bytes, select_texts
from sunledger.llm.parcels import Batches

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BYTES_PER_TOKEN = 3
_SEQUENCE_BITS = 32


class TournamentTree:
    """Track the free capacity of bins. Each node stores the maximum over the bins in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def first_fit(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and item offset."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        if self._room[1] < length:
            self._double()
        free, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free[2 * node] < length)
        placement = node - self._leaves, self._capacity - free[node]
        free[node] -= length
        while node := node // 2:
            free[node] = max(free[2 * node], free[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves *= 2
        self._room = free = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            free[node] = max(free[2 * node], free[2 * node + 1])


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    max_length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``max_length`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``, with the ids as little-endian unsigned 32-bit
    integers. A text with no tokens yields one piece containing only ``end_id``. Even very long texts
    are tokenized whole, which takes about ten times their size in memory.
    """
    get_encoder = tokens.distribute_encoder(documents.sparkSession, tokenizer)

    def tokenize_partition(batches: Batches) -> Batches:
        for batch in arrays.slices(batches, tokens.BUFFER_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            starts = arrays.concat_ranges(0, piece_counts) * max_length
            lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": arrays.to_binary_array(
                        ids, 4 * arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    texts = select_texts(documents, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def estimate_group_count(
    documents: DataFrame,
    max_length: int = 2048,
    group_size: int = 16_384,
    text_col: str = "text",
) -> int:
    """Estimate the group count that gives about ``group_size`` pieces each, without tokenizing."""
    n_documents, n_bytes = count_documents_and_bytes(
        documents.select(col(text_col).alias("text"))
    )
    return (n_documents + n_bytes // (_BYTES_PER_TOKEN * max_length)) // group_size + 1


def pack(
    pieces: DataFrame, n_groups: int, max_length: int = 2048, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Pieces are contiguous from offset 0 in each sequence. Ties in length are broken by a hash of the
    piece's key and ``seed``, so task retries are deterministic. Other columns pass through, and any
    existing ``sequence_id`` or ``offset`` column is replaced.
    """

    def pack_partition(batches: Batches) -> Batches:
        current_group = tree = None
        for batch in batches:
            placements = []
            for group, length in zip(
                batch["sequence_id"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    tree = TournamentTree(max_length)
                sequence, offset = tree.first_fit(length)
                placements.append((group << _SEQUENCE_BITS | sequence, offset))
            columns = [
                *batch.columns[:-2],
                *np.array(placements, np.int64).reshape(-1, 2).T,
            ]
            yield pa.record_batch(columns, schema=batch.schema)

    # Until a piece is packed, sequence_id holds its group and offset holds its sort tiebreaker.
    piece_hash = xxhash64(lit(seed), "doc_id", "start")
    assigned = pieces.drop("sequence_id", "offset").withColumns(
        {"sequence_id": pmod(piece_hash, lit(n_groups)), "offset": piece_hash}
    )
    ordered = assigned.repartitionById(
        n_groups, col("sequence_id").cast("int")
    ).sortWithinPartitions("sequence_id", desc("length"), "offset", "doc_id", "start")
    return ordered.mapInArrow(pack_partition, assigned.schema)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    max_length: int = 2048,
    group_size: int = 16_384,
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and assign each piece a sequence and an offset."""
    n_groups = estimate_group_count(documents, max_length, group_size)
    return pack(
        tokenize_into_pieces(documents, tokenizer, max_length), n_groups, max_length
    )


def build_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id, length, ids`` per sequence, padded unless ``length`` is a power of two."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad("ids", 4 * max_length, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("length") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )
