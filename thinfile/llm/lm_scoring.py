"""Document scoring with a neural language model trained on the corpus itself.

Each text is tokenised into ASCII-lowercased words plus an end token. The log-bilinear network covers
a shortlist of frequent words and maps all others to `RARE`. That token's probability is distributed
over the rare words in proportion to their counts, with Good-Turing mass reserved for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.batches import Batches, run_start_offsets, iter_text_chunks
from thinfile.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    read_corpus,
    text_or_empty,
)
from thinfile.llm.log_bilinear import LogBilinear, Trainer
from thinfile.llm.vocabulary import (
    FIRST_WORD,
    RARE,
    Vocabulary,
    count_words,
    lower_words,
    token_windows,
)
from thinfile.operators.lookup import salted_join
from thinfile.workspace import checkpoint_dataframe

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network dimensions and training hyperparameters.

    Counts for the top `resident` words by frequency are broadcast to every task, and the rest are
    looked up with a join. That cutoff does not affect the results.
    """

    history: int = 2
    width: int = 16
    shortlist: int = 2**13
    noise: int = 2
    rounds: int = 3
    learning_rate: float = 0.6
    resident: int = 2**18
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the word counts and totals of its training corpus."""

    network: LogBilinear
    history: int
    frequent: Vocabulary
    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    unseen_weight: int
    rare_weight: int


def train_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count words and train the network on every token of every row, including duplicate rows.

    Rows are assigned to rounds by a hash of `doc_id`. In each round, every task trains a local copy
    of the network on its partition. The copies are then averaged, weighting each vector by how often
    the task used it. Empty input leaves the network untrained.
    """
    counts = checkpoint_dataframe(count_words(docs))
    frequent_vocab = Vocabulary.most_frequent(
        counts, max(settings.resident, settings.shortlist)
    )
    aggregates = (
        F.coalesce(F.sum("count"), F.lit(0)),
        F.count("*"),
        F.count_if(F.col("count") == 1),
    )
    num_words, num_distinct_words, num_singletons = counts.agg(*aggregates).first()
    num_docs = docs.count()

    shortlist_counts = frequent_vocab.counts[: settings.shortlist]
    num_rare_words = num_words - int(shortlist_counts.sum())
    token_counts = np.concatenate(
        [[num_docs + 1, num_rare_words + 1], shortlist_counts]
    )
    network = LogBilinear.untrained(
        token_counts, settings.history, settings.width, settings.seed
    )
    shortlist = Vocabulary(
        pa.concat_arrays([frequent_vocab.words[: len(shortlist_counts)]]),
        shortlist_counts,
    )
    for round_index in range(settings.rounds):
        assigned_round = F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds))
        network = _train_round(
            docs.filter(assigned_round == round_index),
            network,
            shortlist,
            settings,
            round_index,
        )

    return LanguageModel(
        network,
        settings.history,
        frequent_vocab,
        counts,
        num_docs,
        tokens=num_words + num_docs,
        distinct_tokens=num_distinct_words + (num_docs > 0),
        unseen_weight=num_singletons + 1,
        rare_weight=num_rare_words + num_singletons + 1,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, returning `DOC_KEY_COLUMNS`, `doc_id` and `SCORE_COLUMNS`.

    `score` is the text's log10 probability under the model, and `base_score` under an add-one
    smoothed unigram baseline. `n_known` is how many of the `n_tokens` were seen in training. Null or
    empty text is scored as a single end token. Duplicate rows each get the scores of a single copy.
    """
    partial_scores = checkpoint_dataframe(_score_frequent_words(docs, model))
    rare_words = partial_scores.select(
        *DOC_KEY_COLUMNS, F.explode("other_words").alias("word")
    )
    count = F.coalesce("count", F.lit(0))
    rare_scores = salted_join(rare_words, model.counts, ["word"], "left").select(
        *DOC_KEY_COLUMNS,
        (count > 0).cast("bigint").alias("n_known"),
        F.log10(count + 1).alias("base_score"),
        F.log10(
            F.coalesce("count", F.lit(model.unseen_weight)) / model.rare_weight
        ).alias("score"),
    )
    num_copies = F.count("n_tokens")
    doc_scores = (
        partial_scores.select(*DOC_KEY_COLUMNS, *SCORE_COLUMNS)
        .unionByName(rare_scores, allowMissingColumns=True)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(*((F.sum(name) / num_copies).alias(name) for name in SCORE_COLUMNS))
    )
    base_log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    scores = doc_scores.withColumns(
        {
            "n_tokens": F.col("n_tokens").cast("bigint"),
            "n_known": F.col("n_known").cast("bigint"),
            "base_score": F.col("base_score")
            - F.col("n_tokens") * base_log_denominator,
        }
    )
    return salted_join(
        partial_scores.select(*DOC_KEY_COLUMNS, "doc_id"),
        scores,
        DOC_KEY_COLUMNS,
        "inner",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with one seventh of the documents held out, then score all documents."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = read_corpus(spark, data_dir)
    held_out = bucket.eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _train_round(
    docs: DataFrame,
    network: LogBilinear,
    shortlist: Vocabulary,
    settings: LanguageModelSettings,
    round_index: int,
) -> LogBilinear:
    weight_cols = [f"row_{index}" for index in range(settings.width)]
    context_size = settings.history
    num_noise_samples = settings.noise
    seed = settings.seed
    learning_rate = settings.learning_rate / (round_index + 1)

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network,
            num_noise_samples,
            learning_rate,
            [seed, round_index, TaskContext.get().partitionId()],
        )
        for words in map(lower_words, iter_text_chunks(batches)):
            token_ids = shortlist.ids(words.distinct)[words.codes]
            trainer.learn(token_windows(token_ids, words.counts, context_size))
        used_indices = np.flatnonzero(trainer.uses)
        vectors = trainer.model.weights.take(used_indices, axis=1)
        yield pa.record_batch(
            [used_indices, trainer.uses[used_indices], *vectors],
            ["vector", "uses", *weight_cols],
        )

    schema = ", ".join(
        ["vector bigint", "uses double", *(f"{name} float" for name in weight_cols)]
    )
    averaged = (
        docs.select(text_or_empty())
        .mapInArrow(train_partition, schema)
        .groupBy("vector")
        .agg(
            *(
                (F.sum(F.col(name) * F.col("uses")) / F.sum("uses")).alias(name)
                for name in weight_cols
            )
        )
        .toArrow()
    )
    weights = network.weights.copy()
    weights[:, averaged["vector"].to_numpy()] = [
        averaged[name].to_numpy() for name in weight_cols
    ]
    return replace(network, weights=weights)


def _score_frequent_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores per row from broadcast counts, leaving `other_words` for a join."""
    network = model.network
    context_size = model.history
    frequent_vocab = model.frequent
    num_docs = model.texts
    rare_weight = model.rare_weight

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.pad(frequent_vocab.counts, (FIRST_WORD, 0))
        base_scores = np.log10(counts + 1)
        network_vocab_size = len(network.prior)
        rare_log_probs = np.pad(
            np.log10(counts[network_vocab_size:] / rare_weight), (network_vocab_size, 0)
        )
        for chunk in iter_text_chunks(batches):
            words = lower_words(chunk)
            token_ids = frequent_vocab.ids(words.distinct)[words.codes]
            windows = token_windows(
                np.where(token_ids < network_vocab_size, token_ids, RARE),
                words.counts,
                context_size,
            )
            log_prob_sums = np.add.reduceat(
                network.log_probabilities(windows), run_start_offsets(words.counts + 1)
            )
            base_sums = np.bincount(words.owners, base_scores[token_ids], len(chunk))
            rare_sums = np.bincount(words.owners, rare_log_probs[token_ids], len(chunk))
            other_offsets = np.searchsorted(
                words.owners[token_ids == RARE], np.arange(len(chunk) + 1)
            )
            other_words = words.distinct.take(words.codes[token_ids == RARE])
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in (*DOC_KEY_COLUMNS, "doc_id")},
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts - np.diff(other_offsets) + (num_docs > 0),
                    "base_score": base_sums + math.log10(num_docs + 1),
                    "score": log_prob_sums / math.log(10) + rare_sums,
                    "other_words": pa.ListArray.from_arrays(other_offsets, other_words),
                }
            )

    score_schema = "n_tokens bigint, n_known bigint, base_score double, score double"
    keyed_docs = docs.select(
        *document_key(), F.col("doc_id").cast("bigint"), text_or_empty()
    )
    return keyed_docs.mapInArrow(
        score_partition,
        f"{DOC_KEY_SCHEMA}, doc_id bigint, {score_schema}, other_words array<string>",
    )
