"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a sampling hash of its id (the ``ticket`` column). A source is repeated for as
many full passes as fit in its target, and the remainder comes from documents whose hash is below a
threshold. Histograms of size by hash locate that threshold, so documents are never sorted or
shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from auditframe.functions.values import literal_array
from auditframe.llm.expressions import (
    size_or_zero,
    index_range,
    unused_column_name,
    split_words,
)
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.operators.numbering import number_rows
from auditframe.sources.scratch import write_through

# Three histogram levels of 4,096 buckets resolve about 69 billion hash values.
_BUCKET_BITS, _LEVELS = 12, 3

# Weights by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


class Mixer:
    """Samples weighted mixes of any size from documents with a ``source`` column.

    ``size`` measures a document and defaults to its word count; pass a token count if available.
    Sources missing from a ``weights`` mapping get weight 0. Mixes with the same seed are nested: a
    larger budget selects a superset of a smaller one, and all reuse the first-level histogram.

    Null is treated as a separate source. A null text or size counts as 0, and documents of size 0
    are never selected. Duplicate rows all count; rows of a source with the same id, or with no id,
    share a hash and are selected together. Texts are never truncated, so a very long one can leave
    its source far from its target. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        max_repeats: float = 3,
        size: Column | None = None,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or max_repeats <= 0:
            raise ValueError(
                "give weights that aren't negative, and a positive max_repeats"
            )
        size = size_or_zero(split_words("text")) if size is None else size
        self._docs, self._max_repeats = docs, max_repeats
        self._size = greatest(size.cast("bigint"), lit(0))
        doc_hash = xxhash64(lit(seed), col("doc_id").cast("bigint"))
        self._ticket = shiftrightunsigned(doc_hash, 64 - _BUCKET_BITS * _LEVELS)

        self._tickets = write_through(
            docs.select(
                "source", self._ticket.alias("ticket"), self._size.alias("size")
            )
        )
        self._histogram = write_through(_histogram(self._tickets, level=0))
        source_sizes = self._histogram.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = write_through(_weighted(source_sizes, weights))
        self._source_count, total = self._sources.agg(
            count("*"), F.sum("source_size")
        ).first()
        self.total_size: int = total or 0

    def targets(self, budget: float) -> DataFrame:
        """Allocate ``budget`` by weight: one row per source, with ``source_size`` and ``target``.

        Each target is capped at ``max_repeats`` times the source size. The excess is redistributed
        to the other sources, or left unallocated if all are capped.
        """
        cap = col("source_size") * float(self._max_repeats)
        weight = col("weight")
        rate, prev_capped_count = 0.0, None
        while True:
            is_capped = cap <= weight * rate
            aggregates = (
                count_if(is_capped),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            )
            capped_count, capped_size, uncapped_weight = self._sources.agg(
                *aggregates
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return self._sources.withColumn("target", least(cap, weight * rate))
            rate = max(rate, (budget - (capped_size or 0)) / uncapped_weight)
            prev_capped_count = capped_count

    def thresholds(self, budget: float) -> DataFrame:
        """Return :meth:`targets` with the full ``passes`` and a ``threshold`` for the partial pass.

        Each level finds the bucket where a source's cumulative size crosses its remaining target,
        and only that bucket's documents are included in the next histogram.
        """
        passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        plan = self.targets(budget).withColumn("passes", passes)
        remaining_size = col("target") - col("passes") * col("source_size")
        boundary = plan.select("source", remaining_size.alias("wanted"))

        doc_hashes = self._tickets
        histogram = self._histogram
        for level in range(_LEVELS):
            boundary = write_through(
                _find_boundary_buckets(self._by_source(histogram, boundary, "wanted"))
            )
            if level + 1 < _LEVELS:
                doc_hashes = self._by_source(doc_hashes, boundary, "bucket")
                doc_hashes = doc_hashes.filter(_bucket(level) == col("bucket")).drop(
                    "bucket"
                )
                doc_hashes = doc_hashes if level else write_through(doc_hashes)
                histogram = _histogram(doc_hashes, level + 1)

        # Include the boundary document if doing so brings the total closer to the target.
        threshold = col("bucket") + (2 * col("wanted") >= col("size")).cast("int")
        source_thresholds = boundary.select("source", threshold.alias("threshold"))
        return write_through(
            self._by_source(plan, source_thresholds, "threshold").fillna(0, "threshold")
        )

    def assign(self, budget: float | None = None) -> DataFrame:
        """Add the number of ``copies`` of each document; ``budget`` defaults to the corpus size.

        Also adds the document's ``size`` and its source's ``source_size`` and ``target``,
        overwriting existing columns. Each source's total is within half a document of its target.
        """
        plan_col_name = unused_column_name(self._docs, "plan")
        plans = self.thresholds(self.total_size if budget is None else budget)
        plans = broadcast_if_small(
            plans.select(struct("*").alias(plan_col_name)), self._source_count
        )
        plan = col(plan_col_name)
        copies = plan["passes"] + (self._ticket < plan["threshold"]).cast("int")
        outputs = {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": when(col("size") > 0, copies).otherwise(0).cast("int"),
        }
        docs_with_size = self._docs.withColumn("size", self._size)
        docs_with_plan = docs_with_size.join(
            plans, col("source").eqNullSafe(plan["source"]), "left"
        )
        return docs_with_plan.withColumns(outputs).drop(plan_col_name)

    def mix(self, budget: float | None = None) -> DataFrame:
        """Explode the result of :meth:`assign` into one row per ``copy``, numbered from 0."""
        copy_index = explode(index_range(lit(0), col("copies")))
        return self.assign(budget).withColumn("copy", copy_index)

    def _by_source(
        self, df: DataFrame, per_source: DataFrame, column: str
    ) -> DataFrame:
        lookup_df = broadcast_if_small(
            per_source.select("source", column), self._source_count
        )
        return lookup(df, lookup_df, "source", "left", null_is_key=True)


def _weighted(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            literal_array(named_weights.keys(), "string"),
            literal_array(named_weights.values(), "double"),
        )
        weight = when(isnull("source"), float(weights.get(None, 0)))
        return sources.withColumn(
            "weight", coalesce(weight, weight_map[col("source")], lit(0.0))
        )
    ranked, _ = number_rows(sources, "rank", 0, [col("source").asc_nulls_last()])
    weight_array = literal_array(map(float, weights), "double")
    return ranked.withColumn("weight", weight_array[col("rank") % len(weights)]).drop(
        "rank"
    )


def _bucket(level: int) -> Column:
    return shiftright("ticket", _BUCKET_BITS * (_LEVELS - 1 - level))


def _histogram(doc_hashes: DataFrame, level: int) -> DataFrame:
    buckets = doc_hashes.groupBy("source", _bucket(level).alias("bucket"))
    return buckets.agg(F.sum("size").alias("size"))


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """Return each source's partially selected bucket and the size needed from it (``wanted``)."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("size")
    remainders = histogram.withColumn("wanted", col("wanted") - preceding_size)
    return remainders.filter("wanted >= 0 AND wanted < size")
