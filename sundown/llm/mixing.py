"""Sample a corpus to match target token shares per domain and per source.

Each document has exactly one source and a soft domain assignment given by its posterior. Its sampling rate is its
expected number of copies in the mixture, so a domain's expected token count is the sum of rate x tokens x posterior.
Rates are fitted by projected gradient descent on the squared error, with one distributed pass over a narrow table per
step.

Each step updates a rate by the dot product of the document's posterior and a small vector, plus a per-source scalar.
All rates can be recomputed from this step history, so none are stored between steps. Per-source totals, targets and
steps stay in a DataFrame that is joined to the documents; only domain-level aggregates are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sundown.execution import materialize
from sundown.llm.batches import (
    Batches,
    matrix_to_list_array,
    map_batches,
    list_array_to_matrix,
    apply_text_udf,
)
from sundown.llm.columns import DOC_ID, TEXT, text_hash, uniform
from sundown.llm.domains import DomainClassifier

SOURCE = "source"
DOCUMENTS_PER_TASK = 2_000_000
# The sources table is broadcast if it fits in one task. A source's name and totals are about the size of 16 numbers.
NUMBERS_PER_TASK = 1 << 21
NUMBERS_PER_SOURCE = 16
# A source's salt count is its fraction of the documents times this value, rounded up.
SALTS = 4096
# Keeps steps finite along directions in which the memberships have near-zero variance.
DAMPING = 0.01
STALLED = 0.999
SOURCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class MixtureTargets:
    """Target token shares per domain and per source, and the mixture size as a fraction of the corpus.

    Unlisted domains or sources split the remaining share in proportion to their token counts raised to ``smoothing``:
    1 preserves their proportions and 0 makes them uniform. Entries with no tokens are ignored, and shares are
    normalized to sum to 1.
    """

    domains: Mapping[str, float] = field(default_factory=dict)
    sources: Mapping[str, float] = field(default_factory=dict)
    smoothing: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0

    def domain_shares(
        self, names: Sequence[str], token_counts: np.ndarray
    ) -> np.ndarray:
        has_tokens = token_counts > 0
        has_target = np.array([name in self.domains for name in names])
        fixed_shares = (
            np.array([self.domains.get(name, 0.0) for name in names]) * has_tokens
        )
        free_weights = token_counts**self.smoothing * (has_tokens & ~has_target)
        fixed_scale, free_scale = _normalization_factors(
            fixed_shares.sum(), free_weights.sum()
        )
        return fixed_shares * fixed_scale + free_weights * free_scale

    def source_shares(self, sources: DataFrame) -> DataFrame:
        """Add the target ``share`` to a DataFrame with one row per ``source`` and a ``tokens`` column."""
        explicit = {
            SOURCE: pa.array(self.sources, pa.string()),
            "share": pa.array(self.sources.values(), pa.float64()),
        }
        sources = sources.join(
            F.broadcast(sources.sparkSession.createDataFrame(pa.table(explicit))),
            SOURCE,
            "left",
        )
        has_tokens = F.col("tokens") > 0
        has_target = F.isnotnull("share")
        fixed_share = F.when(has_tokens & has_target, F.col("share")).otherwise(0.0)
        free_weight = F.when(
            has_tokens & ~has_target, F.col("tokens") ** self.smoothing
        ).otherwise(0.0)
        fixed_scale, free_scale = _normalization_factors(
            *sources.agg(_sum_or_zero(fixed_share), _sum_or_zero(free_weight)).first()
        )
        return sources.withColumn(
            "share", fixed_share * fixed_scale + free_weight * free_scale
        )

    @property
    def first_rate(self) -> float:
        return float(min(self.budget, self.max_rate))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``steps`` and the target (``wanted``) and ``expected`` token counts are per domain.

    ``sources`` holds the same three values as columns, with one row per ``source`` in the corpus.
    """

    classifier: DomainClassifier
    sources: DataFrame
    n_sources: int
    targets: MixtureTargets
    steps: tuple[np.ndarray, ...] = ()
    wanted: np.ndarray | None = None
    expected: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        targets: MixtureTargets,
        tolerance: float = 5e-4,
        max_steps: int = 100,
    ) -> Self:
        """Fit on all documents until every error is within ``tolerance`` times the mixture size, or progress stalls.

        Each source has its own target, and null counts as one source. With many sources, an entire share may be smaller
        than ``tolerance``, so each source must also be within ``SOURCE_TOLERANCE`` of its own target.

        Targets that are infeasible with rates from 0 to ``max_rate`` are approximated as closely as possible; compare
        ``wanted`` with ``expected``. If the corpus has no tokens, there is nothing to fit and every rate is the budget.
        """
        classified = apply_text_udf(
            lambda texts: _to_struct_array(*classifier.read(texts)),
            "n_tokens long, posterior array<double>",
        )
        table = docs.select(
            F.col(SOURCE).cast("string"), classified.alias("read")
        ).select(SOURCE, "read.*")
        table = materialize(table.withColumn("row", F.monotonically_increasing_id()))
        n_docs = table.count()
        sources = table.groupBy(SOURCE).agg(
            F.ceil(F.count("*") * SALTS / max(n_docs, 1)).alias("salts"),
            F.sum("n_tokens").alias("tokens"),
            _weighted_array_sum(
                "posterior", len(classifier.domains), F.col("n_tokens")
            ).alias("natural"),
        )
        sources = materialize(
            sources.withColumn("slot", F.monotonically_increasing_id())
        )
        n_partitions = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_docs / DOCUMENTS_PER_TASK),
        )
        return cls(classifier, sources, sources.count(), targets)._descend(
            table.coalesce(n_partitions), tolerance, max_steps
        )

    def rate_documents(self, docs: DataFrame, seed: str = "mixture") -> DataFrame:
        """Return ``document`` (all input columns), ``n_tokens``, ``posterior``, ``rate`` and ``copies`` for each row.

        ``copies`` is the rate, stochastically rounded using a hash of the id and text. Null and empty texts have no
        tokens but still get a rate. Duplicate rows all count and get the same random draw, and ids may be null.
        For a source not seen during fitting, the rate depends only on the document's domains.
        """
        classifier = self.classifier
        compute_rates = partial(_compute_sampling_rates, self.targets, self.steps)

        def classify_and_rate(texts: pa.Array, source_steps: pa.Array) -> pa.Array:
            token_counts, posteriors = classifier.read(texts)
            return _to_struct_array(
                token_counts, posteriors, rate=compute_rates(posteriors, source_steps)
            )

        schema = "n_tokens long, posterior array<double>, rate double"
        rated = apply_text_udf(
            classify_and_rate, schema, f"document.{TEXT}", F.col("steps")
        )
        random_draw = uniform(seed, DOC_ID, text_hash())
        rows = docs.select(
            F.struct("*").alias("document"),
            F.col(SOURCE).cast("string"),
            random_draw.alias("draw"),
        )
        rows = self._with_steps(rows, "draw").select(
            "document", rated.alias("rated"), "draw"
        )
        return rows.selectExpr(
            "document", "rated.*", "INT(ceil(rated.rate - draw)) AS copies"
        )

    def sample(self, docs: DataFrame, seed: str = "mixture") -> DataFrame:
        """Return the sampled mixture, with each row repeated ``copies`` times and its columns unchanged.

        This triggers a shuffle only if the sources table is too large to broadcast.
        """
        rated = self.rate_documents(docs, seed)
        return rated.select(
            "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("document.*")

    def _descend(self, table: DataFrame, tolerance: float, max_steps: int) -> Self:
        """Run projected gradient descent, preconditioned by the inverse second-moment matrix of the memberships.

        Preconditioning makes a step size of 1 both stable and fast. Each document has one source, so the source block
        of the matrix is diagonal and can be eliminated exactly. The resulting Schur complement has one row and column
        per domain, and each source's step is derived from the domain step.
        """
        n_domains = len(self.classifier.domains)
        targets = self.targets
        domain_tokens = np.array(
            self.sources.agg(_weighted_array_sum("natural", n_domains)).first()[0]
        )
        token_budget = float(targets.budget * domain_tokens.sum())
        target_tokens = token_budget * targets.domain_shares(
            self.classifier.domains, domain_tokens
        )
        sources = targets.source_shares(self.sources).withColumns(
            {
                "wanted": F.col("share") * token_budget,
                "expected": F.col("tokens") * targets.first_rate,
                "by_domain": F.transform(
                    "natural", lambda tokens: tokens * targets.first_rate
                ),
                "steps": F.array().cast("array<double>"),
            }
        )
        inverse_diagonal = F.when(
            F.col("tokens") > 0, 1 / ((1 + DAMPING) * F.col("tokens"))
        ).otherwise(0.0)
        weighted_vectors = table.select("posterior", "n_tokens").union(
            self.sources.select("natural", -inverse_diagonal)
        )
        moments = _second_moments(weighted_vectors.toDF("vector", "weight"), n_domains)
        preconditioner = np.linalg.pinv(
            moments + DAMPING * np.diag(domain_tokens), hermitian=True
        )

        source_error = F.col("expected") - F.col("wanted")
        # No step can reduce this part of the error. Including it in the loss would mask progress on other sources.
        shortfall = F.greatest(
            F.col("wanted") - F.col("tokens") * targets.max_rate, F.lit(0.0)
        )
        max_source_error = F.least(
            F.col("wanted") * SOURCE_TOLERANCE, F.lit(tolerance * token_budget)
        )
        domain_shortfall = sources.agg(
            _weighted_array_sum("natural", n_domains, F.try_divide(shortfall, "tokens"))
        ).first()[0]
        aggregations = [
            _weighted_array_sum("by_domain", n_domains).alias("expected"),
            _weighted_array_sum(
                "natural", n_domains, source_error * inverse_diagonal
            ).alias("explained"),
            _sum_or_zero((source_error**2 - shortfall**2) * inverse_diagonal).alias(
                "loss"
            ),
            F.count_if(F.abs(source_error + shortfall) > max_source_error).alias("off"),
        ]
        mixture = replace(self, sources=sources, wanted=target_tokens)
        loss = math.inf
        while True:
            totals = mixture.sources.agg(*aggregations).first()
            mixture = replace(mixture, expected=np.array(totals.expected))
            domain_errors = mixture.expected - target_tokens
            residual = domain_errors - totals.explained
            previous_loss = loss
            loss = residual @ preconditioner @ residual + totals.loss
            converged = (
                np.abs(domain_errors + domain_shortfall).max()
                <= tolerance * token_budget
                and not totals.off
            )
            if (
                converged
                or loss > STALLED * previous_loss
                or len(mixture.steps) >= max_steps
            ):
                return mixture
            domain_step = preconditioner @ residual
            source_step = (
                source_error - _dot("natural", domain_step)
            ) * inverse_diagonal
            sources = mixture.sources.withColumn(
                "steps", F.array_append("steps", source_step)
            )
            mixture = replace(
                mixture, sources=sources, steps=(*mixture.steps, domain_step)
            )._recounted(table)

    def _recounted(self, table: DataFrame) -> Self:
        """Return a copy with each source's ``expected`` and ``by_domain`` tokens recomputed from the current steps."""
        compute_rates = partial(_compute_sampling_rates, self.targets, self.steps)

        def compute_partial_sums(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                posteriors = list_array_to_matrix(batch["posterior"])
                expected_tokens = (
                    compute_rates(posteriors, batch["steps"])
                    * batch["n_tokens"].to_numpy()
                )
                slots, slot_indices = np.unique(
                    batch["slot"].to_numpy(), return_inverse=True
                )
                sums = np.column_stack(
                    [
                        np.bincount(slot_indices, expected_tokens * probs)
                        for probs in posteriors.T
                    ]
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "part": sums.sum(axis=1),
                        "parts": matrix_to_list_array(sums),
                    }
                )

        rows = self._with_steps(table, "row").select(
            "slot", "n_tokens", "posterior", "steps"
        )
        aggregations = F.sum("part").alias("expected"), _weighted_array_sum(
            "parts", len(self.classifier.domains)
        ).alias("by_domain")
        totals = (
            map_batches(
                rows,
                compute_partial_sums,
                "slot long, part double, parts array<double>",
            )
            .groupBy("slot")
            .agg(*aggregations)
        )
        sources = totals.join(
            self._hinted(self.sources.drop("expected", "by_domain")), "slot"
        )
        return replace(
            self, sources=materialize(sources.coalesce(self._source_tasks()))
        )

    def _with_steps(self, rows: DataFrame, salt_by: str) -> DataFrame:
        """Join each row to its source's ``slot`` and ``steps``. Shuffle joins salt large sources to avoid skew."""
        sources = self.sources.select(
            F.col(SOURCE).alias("key"), "slot", "steps", "salts"
        )
        join_condition = F.col(SOURCE).eqNullSafe(F.col("key"))
        if self._source_tasks() > 1:
            skewed_sources = F.broadcast(
                sources.where("salts > 1").select("key", "salts")
            )
            salt = F.pmod(F.xxhash64(salt_by), F.coalesce("salts", F.lit(1)))
            rows = rows.join(skewed_sources, join_condition, "left").select(
                *rows.columns, salt.alias("salt")
            )
            sources = sources.withColumn(
                "each_salt", F.expr("explode(sequence(0, salts - 1))")
            )
            join_condition &= F.col("salt") == F.col("each_salt")
        steps = F.coalesce("steps", F.array_repeat(F.lit(0.0), len(self.steps)))
        return rows.join(self._hinted(sources), join_condition, "left").withColumn(
            "steps", steps
        )

    def _source_tasks(self) -> int:
        values_per_row = (
            NUMBERS_PER_SOURCE + len(self.steps) + 2 * len(self.classifier.domains)
        )
        return max(1, math.ceil(self.n_sources * values_per_row / NUMBERS_PER_TASK))

    def _hinted(self, sources: DataFrame) -> DataFrame:
        return sources.hint("broadcast" if self._source_tasks() == 1 else "merge")


def _compute_sampling_rates(
    targets: MixtureTargets,
    steps: Sequence[np.ndarray],
    posteriors: np.ndarray,
    source_steps: pa.Array,
) -> np.ndarray:
    rates = np.full(len(posteriors), targets.first_rate)
    for domain_step, source_step in zip(
        steps, list_array_to_matrix(source_steps).T, strict=True
    ):
        rates = np.clip(
            rates - posteriors @ domain_step - source_step, 0, targets.max_rate
        )
    return rates


def _normalization_factors(fixed_sum: float, free_sum: float) -> tuple[float, float]:
    """Return scale factors for the fixed shares and the free weights so that together they sum to 1."""
    remaining_share = max(1 - fixed_sum, 0) if free_sum else 0
    total = (fixed_sum + remaining_share) or 1
    return 1 / total, remaining_share / (free_sum or 1) / total


def _second_moments(rows: DataFrame, width: int) -> np.ndarray:
    """Sum ``weight`` times the outer product of ``vector`` with itself over all rows."""

    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros((width, width))
        for batch in filter(len, batches):
            vectors = list_array_to_matrix(batch["vector"])
            total += (vectors.T * batch["weight"].to_numpy()) @ vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "part": total[total != 0]}
        )

    cells = (
        map_batches(rows, compute_partial_sums, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part"))
        .collect()
    )
    moments = np.zeros((width, width))
    moments.put([cell for cell, _ in cells], [total for _, total in cells])
    return moments


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0.0))


def _weighted_array_sum(
    array_col: str, width: int, weight: Column | float = 1.0
) -> Column:
    return F.array(*(_sum_or_zero(F.col(array_col)[i] * weight) for i in range(width)))


def _dot(array_col: str, vector: np.ndarray) -> Column:
    products = F.zip_with(array_col, F.lit(vector.tolist()), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _to_struct_array(
    token_counts: np.ndarray, posteriors: np.ndarray, **extra_fields: np.ndarray
) -> pa.Array:
    fields = {
        "n_tokens": token_counts,
        "posterior": matrix_to_list_array(posteriors),
        **extra_fields,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
