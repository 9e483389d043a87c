"""The linear repayment model, stored as a table with any number of terms."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.numbers import sum_columns
from thinfile.functions.risk import sigmoid
from thinfile.models.terms import INTERCEPT, parse_indicator_term, term_values
from thinfile.operators.lookup import Lookup
from thinfile.schema import NUMERIC_FEATURES, TEXT_INPUTS
from thinfile.sources.tables import read_table

MAX_REASONS = 16

_MAX_LITERAL_TERMS = 1 + len(NUMERIC_FEATURES) + len(TEXT_INPUTS) + MAX_REASONS
_INCOMPLETE_TERMS_MESSAGE = "The scorecard has terms without a center, spread or weight"


class Term(NamedTuple):
    """One row of a scorecard."""

    name: str
    center: float
    spread: float
    weight: float

    def contribution(self, value: Column | float) -> Column | float:
        """Return the term's contribution to the log odds of repayment for the given value."""
        return self.weight * (value - self.center) / self.spread


@dataclass(frozen=True)
class Scorecard:
    """A logistic model whose log odds are the sum of its terms' contributions.

    `terms` are inlined in the query plan as literals: all numeric terms, plus the few indicators
    with the lowest contribution at value 0. Any remaining indicators stay in the `further` lookup
    table, where each input row matches at most two. `further_baseline` is their total contribution
    when they are all 0.
    """

    terms: tuple[Term, ...]
    further: Lookup | None = None
    further_baseline: float = 0.0

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> Scorecard:
        """Build a scorecard from a table with `term`, `center`, `spread` and `weight` columns."""
        cols = Term(*map(F.col, ("term", "center", "spread", "weight")))
        is_indicator = cols.name.rlike(f"^({'|'.join(TEXT_INPUTS)})=")
        ranked_df = terms_df.select(*cols).orderBy(
            is_indicator, cols.contribution(0.0), cols.name
        )
        top_terms = [Term(*values) for values in ranked_df.take(_MAX_LITERAL_TERMS + 1)]
        if any(None in term for term in top_terms):
            raise ValueError(_INCOMPLETE_TERMS_MESSAGE)
        terms = tuple(sorted(top_terms[:_MAX_LITERAL_TERMS]))
        if len(top_terms) == len(terms):
            return cls(terms)

        effects = F.struct(
            cols.contribution(1.0).alias("set"), cols.contribution(0.0).alias("unset")
        )
        remaining_df = terms_df.filter(~cols.name.isin([term.name for term in terms]))
        lookup = Lookup(
            remaining_df.select(cols.name.alias("_term"), effects.alias("_effect")),
            ["_term"],
        )
        agg_exprs = F.sum("_effect.unset"), F.count_if(F.col("_effect.unset").isNull())
        baseline, incomplete_count = lookup.table.agg(*agg_exprs).first()
        if incomplete_count:
            raise ValueError(_INCOMPLETE_TERMS_MESSAGE)
        return cls(terms, lookup, baseline)

    def numeric_log_odds(self) -> Column:
        """Return the log odds contribution of the intercept and the numeric features."""
        numeric_terms = [
            term for term in self.terms if not parse_indicator_term(term.name)
        ]
        values = term_values(term.name for term in numeric_terms)
        return sum_columns(
            [
                F.lit(0.0),
                *(term.contribution(values[term.name]) for term in numeric_terms),
            ]
        )

    def with_log_odds(self, df: DataFrame, output_col: str = "log_odds") -> DataFrame:
        """Add the log odds of repayment as `output_col`."""
        baseline, effects = self.further_baseline, {}
        for term in self.terms:
            if indicator := parse_indicator_term(term.name):
                baseline += term.contribution(0.0)
                effects.setdefault(indicator[0], {})[indicator[1]] = (
                    term.weight / term.spread
                )
        joined_df, effect_cols = self._with_own_terms(df)
        deltas = [
            F.col(name)["set"] - F.col(name)["unset"] for name in effect_cols.values()
        ]
        for text_input, by_category in effects.items():
            effect_map = F.map_from_arrays(
                F.lit(list(by_category)), F.lit(list(by_category.values()))
            )
            deltas.append(F.try_element_at(effect_map, F.col(text_input)))
        indicator_deltas = (F.coalesce(delta, F.lit(0.0)) for delta in deltas)
        log_odds = sum_columns([baseline + self.numeric_log_odds(), *indicator_deltas])
        return joined_df.withColumn(output_col, log_odds).drop(*effect_cols.values())

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the unrounded probability of repayment as `output_col`."""
        return self.with_log_odds(df, output_col).withColumn(
            output_col, sigmoid(F.col(output_col))
        )

    def with_lowest_terms(self, df: DataFrame, count: int) -> DataFrame:
        """Add `lowest`, an array of each row's `count` lowest-contributing terms.

        Each element is a struct of `contribution` and `term`. The intercept is excluded.
        """
        if count > MAX_REASONS:
            raise ValueError(f"At most {MAX_REASONS} terms can be listed")
        values = term_values(term.name for term in self.terms)
        candidates = [
            _contribution_struct(term.contribution(values[term.name]), F.lit(term.name))
            for term in self.terms
            if term.name != INTERCEPT
        ]
        joined_df, effect_cols = self._with_own_terms(df)
        for text_input, effect_col in effect_cols.items():
            entry = _contribution_struct(
                F.col(effect_col)["set"], _indicator_term_name(text_input)
            )
            candidates.append(F.when(F.col(effect_col).isNotNull(), entry))
        lowest = F.slice(F.sort_array(F.array_compact(F.array(*candidates))), 1, count)
        return joined_df.withColumn("lowest", lowest).drop(*effect_cols.values())

    def _with_own_terms(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Join each text input to its matching indicator in the `further` lookup.

        Return the joined DataFrame and a mapping from text input to effect column name.
        """
        effect_cols = {name: f"_{name}_effect" for name in TEXT_INPUTS if self.further}
        for text_input, effect_col in effect_cols.items():
            joined_df = self.further.join(
                df.withColumn("_term", _indicator_term_name(text_input))
            )
            df = joined_df.drop("_term").withColumnRenamed("_effect", effect_col)
        return df, effect_cols


def load_saved_scorecard(spark: SparkSession, data_dir: str) -> Scorecard:
    """Load the serving scorecard from the `model_terms` table in `data_dir`."""
    return Scorecard.from_table(read_table(spark, data_dir, "model_terms"))


def _indicator_term_name(text_input: str) -> Column:
    return F.concat(F.lit(f"{text_input}="), text_input)


def _contribution_struct(contribution: Column, term: Column) -> Column:
    return F.struct(contribution.alias("contribution"), term.alias("term"))
