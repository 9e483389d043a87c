"""Streaming jobs for peer benchmarks, peer comparisons and daily top applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.functions.features import SIGNAL_INPUTS, repayment_signal
from thinfile.functions.numbers import finite
from thinfile.functions.times import utc_day
from thinfile.functions.validation import is_valid
from thinfile.operators.cleaning import clean_applicants
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import top_rows
from thinfile.operators.parsing import parse_requests
from thinfile.plans.intake.updates import ApplicantTable, to_initial_versions
from thinfile.plans.peers.benchmarks import TOP_N_PER_LOCATION, PeerBenchmarks
from thinfile.schema import DELAY, INCOME, LOCATION, OCCUPATION, SAVINGS
from thinfile.sources.append_table import AppendTable
from thinfile.sources.loads import LoadStore
from thinfile.sources.tables import read_table, stream_table
from thinfile.streaming.runner import StreamingJob, UpsertingJob
from thinfile.workspace import cached, new_run_dir


class PeerComparison(StreamingJob):
    """Enriches each valid request with peer comparisons and the applicant's recorded income."""

    columns = (
        "request_id",
        "relative_income",
        "relative_savings",
        "on_file",
        "recorded_income",
    )

    def start(self, requests: DataFrame, applicants: DataFrame) -> StreamingQuery:
        """Start the streaming query using a one-time snapshot of benchmarks and applicants."""
        benchmarks = PeerBenchmarks(clean_applicants(applicants, SIGNAL_INPUTS))
        join_keys = ["applicant_id"]
        income_store = LoadStore(
            self.spark, new_run_dir(self.spark, "recorded-incomes"), join_keys
        )
        income = finite(F.col(INCOME)).alias("recorded_income")
        income_store.add(
            applicants.select(*join_keys, F.lit(True).alias("on_file"), income)
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df.distinct()) as deduped_df:
                new_df = self._comparisons.unseen(deduped_df)
                lookup = Lookup(income_store.matching(deduped_df, join_keys), join_keys)
                enriched_df = lookup.join(benchmarks.compare(new_df)).fillna(
                    {"on_file": False}
                )
                self._comparisons.append(enriched_df.select(*self.columns))

        valid_df = parse_requests(requests).filter("is_valid")
        df = valid_df.select(
            "request_id", "applicant_id", LOCATION, OCCUPATION, INCOME, SAVINGS
        )
        return self._run(df, process_batch)

    def read(self) -> DataFrame:
        """Return one row per valid request."""
        return self._comparisons.read()

    @property
    def _comparisons(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/comparisons", ["request_id"])


class LiveBenchmarks(UpsertingJob):
    """Maintains location and occupation benchmarks over current, valid applicant versions.

    Each batch updates the stored sums incrementally, subtracting superseded versions and adding
    new ones, so the population is never re-aggregated. Income sums are bucketed by order of
    magnitude; otherwise an extreme outlier's rounding error would persist after its correction.
    """

    key = ("peer_kind", "peer_value", "income_magnitude")

    def start(self, updates: DataFrame, applicants: DataFrame) -> StreamingQuery:
        """Start the streaming query over `updates`, with `applicants` as the initial snapshot."""
        applicant_table = ApplicantTable(self.spark, f"{self.folder}/applicants")
        applicant_table.start(applicants)
        if not self.table.exists():
            self.table.upsert(
                self._add_up(
                    _compute_benchmark_deltas(to_initial_versions(applicants), 1)
                )
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(applicant_table.changes(batch_df)) as changes:
                reversals = _compute_benchmark_deltas(changes.select("stored.*"), -1)
                deltas = self._add_up(
                    _compute_benchmark_deltas(changes, 1).unionByName(reversals)
                )
                # Merge the sums first: a replayed batch must still find the versions it replaces.
                self.table.merge(deltas, self._add_up, batch_id)
                applicant_table.commit(changes, batch_id)

        return self._run(updates, process_batch)

    def read(self) -> DataFrame:
        """Return the population and averages of each non-empty peer group."""
        population = F.sum("population")
        return (
            self.table.read()
            .filter(F.col("population") > 0)
            .groupBy("peer_kind", "peer_value")
            .agg(
                population.alias("population"),
                (F.sum("income_sum") / population).alias("avg_income"),
                (F.sum("savings_sum").cast("double") / population).alias("avg_savings"),
                (F.sum("delay_sum") / population).alias("avg_delay"),
            )
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.key]
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )


def _compute_benchmark_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return signed deltas to the location and occupation sums for valid, non-deleted versions."""
    peer_groups = F.create_map(
        F.lit("location"), LOCATION, F.lit("occupation"), OCCUPATION
    )
    return versions.filter(~F.col("is_deleted") & is_valid()).select(
        F.explode(peer_groups).alias("peer_kind", "peer_value"),
        F.ceil(F.log10(F.col(INCOME) + 1)).alias("income_magnitude"),
        F.lit(sign).alias("population"),
        (F.col(INCOME) * sign).alias("income_sum"),
        (F.col(SAVINGS) * sign).cast("decimal(38, 18)").alias("savings_sum"),
        (F.col(DELAY) * sign).alias("delay_sum"),
    )


class DailyTopApplicants(UpsertingJob):
    """Tracks the top five applicants per day and location by their highest repayment signal.

    Only the top five are stored, since an applicant who drops out can re-enter only with a better
    request. The merge is idempotent, so no deduplication state is needed.
    """

    key = ("request_day", LOCATION)

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Start the streaming query."""
        # Negate the signal so entries sort by descending signal, then by request id.
        entry = F.struct(
            (-repayment_signal()).alias("weakness"), "request_id", "applicant_id"
        )
        valid_df = parse_requests(requests.dropna(subset=["applicant_id"])).filter(
            "is_valid"
        )
        entries = valid_df.select(
            utc_day("received_at").alias("request_day"),
            LOCATION,
            F.array(entry).alias("leaders"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(self._strongest(batch_df), self._strongest, batch_id)

        return self._run(entries, process_batch)

    def read(self) -> DataFrame:
        """Return one row per day, location and `segment_rank`."""
        ranked_df = self.table.read().select(
            "*", F.posexplode("leaders").alias("place", "entry")
        )
        return ranked_df.select(
            *self.key,
            (F.col("place") + 1).alias("segment_rank"),
            "entry.applicant_id",
            "entry.request_id",
            (-F.col("entry.weakness")).alias("repayment_signal"),
        )

    def _strongest(self, rankings: DataFrame) -> DataFrame:
        entries = rankings.select(*self.key, F.explode("leaders").alias("entry"))
        best_df = entries.groupBy(*self.key, "entry.applicant_id").agg(
            F.min("entry").alias("entry")
        )
        top_n_df = top_rows(best_df, TOP_N_PER_LOCATION, by=self.key, order=["entry"])
        sorted_entries = F.sort_array(F.collect_list("entry"))
        return top_n_df.groupBy(*self.key).agg(sorted_entries.alias("leaders"))


def stream_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming request with peer benchmarks and the applicant's stored record."""
    job = PeerComparison(spark, new_run_dir(spark, "peer-comparison"))
    requests = stream_table(spark, data_dir, "score_requests", spread=True)
    job.start(requests, read_table(spark, data_dir, "applicants")).awaitTermination()
    return job.read()


def stream_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain peer benchmarks as applicants are inserted, updated and deleted."""
    job = LiveBenchmarks(spark, new_run_dir(spark, "live-benchmarks"))
    updates = stream_table(spark, data_dir, "applicant_updates")
    job.start(updates, read_table(spark, data_dir, "applicants")).awaitTermination()
    return job.read()


def stream_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top five applicants per day and location as requests arrive."""
    job = DailyTopApplicants(spark, new_run_dir(spark, "daily-leaders"))
    job.start(
        stream_table(spark, data_dir, "score_requests", spread=True)
    ).awaitTermination()
    return job.read()
