"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). Pieces are hash-partitioned evenly into pools. Within each pool they are placed
longest first into the best bin with capacity in all three dimensions, or a new bin if none fits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thinfile.llm.corpus import read_corpus, unpack_row
from thinfile.llm.tokenizing import tokenize_documents
from thinfile.workspace import checkpoint_dataframe

FIT_HEURISTICS = ("residual_norm", "dot_product")

_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class VectorBestFit:
    """Sequence capacities and the heuristic for choosing among feasible bins.

    Each dimension is normalized by its capacity and weighted by `weights`, in the order tokens,
    documents, attention. `residual_norm` picks the bin with the least residual capacity after
    placement, and `dot_product` picks the bin whose load best aligns with the piece's demand.
    `attention` defaults to the cost of a single piece that fills the sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual_norm"

    def __post_init__(self) -> None:
        if self.rule not in FIT_HEURISTICS:
            raise ValueError(f"rule must be one of {FIT_HEURISTICS}")
        if self.capacities.min() < 1:
            raise ValueError("Every capacity must be at least 1")

    @property
    def capacities(self) -> np.ndarray:
        """The per-sequence limits on tokens, documents and attention cost."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], float)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, int(np.sqrt(self.capacities[2])))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign pieces to bins in the given order and return their bin indices and offsets."""
        if not np.all((lengths >= 0) & (lengths <= self.longest_piece)):
            raise ValueError(f"A piece must have from 0 to {self.longest_piece} tokens")
        capacities = self.capacities[:, None]
        scale = np.array(self.weights) / self.capacities**2
        demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)[
            :, :, None
        ]
        residual = np.repeat(capacities, len(lengths), axis=1)
        bins, offsets = np.empty((2, len(lengths)), np.int64)
        num_bins = 0
        for i, demand in enumerate(demands):
            feasible_bins = np.flatnonzero(
                (residual[:, :num_bins] >= demand).all(axis=0)
            )
            if not len(feasible_bins):
                best_bin, num_bins = num_bins, num_bins + 1
            elif self.rule == "residual_norm":
                best_bin = feasible_bins[
                    np.argmin(
                        scale @ (residual.take(feasible_bins, axis=1) - demand) ** 2
                    )
                ]
            else:
                best_bin = feasible_bins[
                    np.argmin(scale @ (residual.take(feasible_bins, axis=1) * demand))
                ]
            bins[i], offsets[i] = best_bin, self.tokens - residual[0, best_bin]
            residual[:, best_bin] -= demand[:, 0]
        return bins, offsets


def pack_pieces(
    pieces_df: DataFrame,
    packer: VectorBestFit = VectorBestFit(),
    *,
    pool_pieces: int = 2**13,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, packing contiguously from offset 0.

    Every row, including duplicates, is placed exactly once, and null lengths count as 0. Pools hold
    about `pool_pieces` rows regardless of id skew, and each leaves at most one nearly empty sequence.
    """
    hashed_df = checkpoint_dataframe(
        pieces_df.select(
            F.struct("*").alias("row"),
            F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length"),
            F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
        )
    )
    num_pools = hashed_df.count() // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = packer.place(pool["length"].to_numpy())
        sequence_ids = pool["pool"].to_numpy() << _SEQUENCE_BITS | bins
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([hashed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled_df = hashed_df.withColumn("pool", F.pmod("draw", F.lit(num_pools)))
    return unpack_row(
        pooled_df.groupBy("pool").applyInArrow(pack_pool, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into one row per training sequence.

    Returns `sequence_id`, `ids`, and the arrays `doc_ids` and `offsets`, which mark where each piece
    starts for cross-document attention masking.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def training_sequences(
    docs: DataFrame, packer: VectorBestFit = VectorBestFit()
) -> DataFrame:
    """Tokenize and pack documents into sequences. See `assemble_sequences` for the output schema."""
    return assemble_sequences(
        pack_pieces(tokenize_documents(docs, packer.longest_piece), packer)
    )


def build_packing_manifest(
    docs: DataFrame, packer: VectorBestFit = VectorBestFit()
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces_df = tokenize_documents(docs, packer.longest_piece)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packer
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a sequence of at most 2,048 tokens."""
    return build_packing_manifest(read_corpus(spark, data_dir))
