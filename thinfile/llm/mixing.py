"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, and the resulting word stream is split into
fixed-size blocks. The mix is a sequence of slots. Slot i is assigned to the source whose cumulative
weight interval contains the i-th van der Corput point, and a source's k-th slot holds its k-th
block. Any contiguous range of the mix therefore approximates the target proportions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.batches import Batches
from thinfile.llm.corpus import WORD_PATTERN, read_corpus, unpack_row, text_or_empty
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import with_row_numbers, with_running_totals
from thinfile.sources.tables import create_local_dataframe
from thinfile.workspace import checkpoint_dataframe

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 2**20

_PLAN_SCHEMA = (
    "source string, source_no int, source_size bigint, target double, quota bigint"
)


class SourceMix:
    """A weighted mix of `docs`, which must have `doc_id`, a string `source` and `size` in words.

    `weight_fn` receives the sources in code point order, nulls last, and returns their weights;
    sources it omits are excluded. The mix contains `budget` times the corpus word count, with at
    most `max_epochs` epochs per source. Each source contributes exactly its target, rounded to
    whole words, so its last document may be truncated. Null sizes count as 0, duplicate rows are
    treated as separate documents, and the mix is deterministic for a given seed. Weights are
    configuration, so more than `MAX_SOURCES` sources raises an error.

    `spans` describes the mix: starting at `offset`, block `slot` holds `words` words of document
    `doc_id`, beginning at word `start`, for the given `epoch`. Slots define the order and may have
    gaps.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: Callable[[Sequence[Source]], Weights],
        *,
        budget: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 2048,
        seed: int = 42,
    ) -> None:
        if budget < 0 or max_epochs < 1 or block_words < 1:
            raise ValueError(
                "budget must be at least 0, and max_epochs and block_words at least 1"
            )
        spark = docs.sparkSession
        indexed_df = checkpoint_dataframe(
            docs.select(
                F.struct("*").alias("row"),
                "doc_id",
                F.struct(F.col("source").alias("source")).alias("origin"),
                F.greatest("size", F.lit(0)).cast("bigint").alias("size"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        # Checkpoints don't support column pruning, so planning uses a separate one without the text.
        metadata_df = checkpoint_dataframe(indexed_df.drop("row"))
        sizes = _collect_source_sizes(metadata_df)
        targets = allocate_word_budget(
            sizes, weight_fn(list(sizes)), budget, max_epochs
        )
        quotas = [round(targets[source]) for source in sizes]
        plan_rows = zip(
            sizes, range(len(sizes)), sizes.values(), targets.values(), quotas
        )
        plan_df = create_local_dataframe(spark, plan_rows, _PLAN_SCHEMA).withColumn(
            "origin", F.struct("source")
        )
        plan_lookup = Lookup(plan_df, ["origin"])
        self._rows = plan_lookup.join(indexed_df)

        slots_df = schedule_blocks(
            spark, [-(-quota // block_words) for quota in quotas]
        )
        blocks_df = _build_blocks(plan_lookup.join(metadata_df), block_words, seed)
        spans_df = blocks_df.join(slots_df, ["source_no", "block"])
        self.spans = spans_df.select(
            "slot", "offset", "doc_id", "epoch", "start", "words", "row_no"
        )

    def usage(self) -> DataFrame:
        """Return every row with its source's `source_size` and `target`, and its words `taken`."""
        usage_df = self._rows.join(self._taken(), "row_no", "left").fillna({"taken": 0})
        return unpack_row(usage_df, "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return each row once per epoch that uses it. Requires a `text` column.

        For partially used documents, `text` and `size` are truncated to the part used.
        """
        size = F.col("size")
        remaining = F.col("left")
        text = F.col("row.text")
        text_update = {
            "text": F.when(
                remaining < size, _truncate_to_words(text, remaining)
            ).otherwise(text)
        }
        epochs_df = self._passes().withColumns(
            text_update | {"size": F.least(remaining, size)}
        )
        return unpack_row(epochs_df, "text", "size")

    def whole_documents(self) -> DataFrame:
        """Return unmodified rows, once per epoch, up to the document boundary nearest each target.

        A source's last document is kept if at least half of it fits in the quota, so the source
        deviates from its rounded target by at most half of that document.
        """
        return unpack_row(self._passes().filter(2 * F.col("left") >= F.col("size")))

    def _passes(self) -> DataFrame:
        """Explode to one row per epoch used; `left` is the words remaining as that epoch starts."""
        used_df = Lookup(self._taken(), ["row_no"]).join(
            self._rows, "inner", unique=True
        )
        return used_df.withColumn(
            "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
        )

    def _taken(self) -> DataFrame:
        return self.spans.groupBy("row_no").agg(F.sum("words").alias("taken"))


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add `size`, the word count of the text, or 0 for null text."""
    return docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    )


def tiered_weights(sources: Sequence[Source]) -> Weights:
    """Assign weights to the sources by cycling through 5, 2, 1."""
    return dict(zip(sources, cycle((5, 2, 1))))


def allocate_word_budget(
    sizes: Mapping[Source, int], weights: Weights, budget: float, max_epochs: int
) -> dict[Source, float]:
    """Return each source's target word count, redistributing any shortfall by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_words = Fraction(budget) * sum(sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign a `slot` to each (`source_no`, `block`) pair, given each source's block count.

    Scaled by 2^m, the first 2^m van der Corput points are the bit-reversal permutation of the
    integers below 2^m. Each integer occurs once, so every source gets exactly one slot per block.
    Points beyond the last source are skipped.
    """
    cumulative_counts = np.cumsum(block_counts, dtype=np.int64)
    total_blocks = sum(block_counts)
    num_bits = max(total_blocks - 1, 0).bit_length()

    def assign_sources(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["id"].to_numpy()
            points = np.zeros_like(slots)
            for bit in range(num_bits):
                points = points << 1 | slots >> bit & 1
            sources = np.searchsorted(cumulative_counts, points, side="right").astype(
                np.int32
            )
            yield pa.record_batch({"slot": slots, "source_no": sources}).filter(
                points < total_blocks
            )

    slots_df = spark.range(2**num_bits).mapInArrow(
        assign_sources, "slot bigint, source_no int"
    )
    ranked_df = with_row_numbers(slots_df, by=["source_no"], order=["slot"])
    return ranked_df.select("slot", "source_no", (F.col("rank") - 1).alias("block"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using tiered weights and report how many words each document contributes."""
    docs = with_word_counts(read_corpus(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    usage_df = SourceMix(docs, tiered_weights).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def _collect_source_sizes(df: DataFrame) -> dict[Source, int]:
    sizes = dict(
        df.groupBy("origin.source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    return dict(sorted(sizes.items(), key=lambda entry: (entry[0] is None, entry[0])))


def _build_blocks(df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source per epoch, truncate the stream at its quota, and split it into blocks."""
    last_epoch = F.expr("CAST((quota - 1) DIV source_size AS int)")
    epochs_df = (
        df.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .select("source_no", "quota", "epoch", "draw", "doc_id", "size", "row_no")
    )
    sort_columns = ["epoch", "draw", "size", "row_no"]
    offsets_df = with_running_totals(
        epochs_df, ["size"], by=["source_no"], order=sort_columns
    ).withColumns(
        {
            "first": F.col("size_so_far") - F.col("size"),
            "end": F.least("size_so_far", "quota"),
        }
    )
    overlapping_blocks = F.expr(
        f"sequence(first DIV {block_words}, (end - 1) DIV {block_words})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("first", block_start)
    return (
        offsets_df.filter(F.col("first") < F.col("end"))
        .withColumn("block", F.explode(overlapping_blocks))
        .withColumns(
            {
                "offset": span_start - block_start,
                "start": span_start - F.col("first"),
                "words": F.least("end", block_start + block_words) - span_start,
            }
        )
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after its first `num_words` words."""
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(words_with_whitespace, 1, num_words.cast("int")), "")
