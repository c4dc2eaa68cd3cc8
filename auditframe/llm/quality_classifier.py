"""A text quality classifier that needs only trusted positive examples, and no negative labels.

The model is linear in hashed n-grams, and is trained by positive-unlabelled (PU) learning on
bounded samples of the trusted texts and of the corpus. The class *prior* that the PU risk needs,
the fraction of high-quality text, is estimated over the whole corpus.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    isnull,
    lit,
)

from auditframe.functions.lottery import ticket
from auditframe.llm.chunks import lengths_to_offsets, map_chunks
from auditframe.llm.documents import DOC_KEY, select_keyed_texts
from auditframe.llm.pu_learning import estimate_best_bin_prior, minimise_risk, sigmoid
from auditframe.llm.text_features import (
    NUM_FEATURES,
    METRIC_NAMES,
    SparseRows,
    extract_text_features,
)
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import write_through

_EXAMPLE_COLUMNS = ("doc_id", "text_hash", "positive")
_EXAMPLE_SCHEMA = "doc_id bigint, text_hash int, positive boolean, columns array<int>, values array<float>"
_SCORE_BINS = 1_000
# Each word produces four n-grams, so use smaller text chunks than elsewhere.
_CHUNK_BYTES = 2 << 20
# Shrink the prior: overestimating it lets bad text pass unpenalised, while a slight underestimate
# is harmless.
_PRIOR_MARGIN = 0.95


class QualityModel(NamedTuple):
    """A linear model: ``weights`` for the selected feature ``columns``, and the class prior."""

    columns: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    prior: float = 0.5


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's key and a quality ``score`` between 0 and 1, without a shuffle.

    The score depends only on the text, which is never truncated. A text that is null or has no
    words scores 0. Duplicate rows and rows with a null id are scored normally, other columns are
    ignored, and empty input returns no rows.
    """
    score_fn = partial(_score_chunk, model)
    schema = "doc_id bigint, text_hash int, score double"
    return map_chunks(
        select_keyed_texts(docs), score_fn, schema, chunk_bytes=_CHUNK_BYTES
    )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = 5_000,
    max_features: int = 8_192,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a corpus, using the ``doc_id`` values in ``trusted`` as positive examples.

    Training uses at most ``sample_rows`` trusted texts and as many corpus texts, restricted to the
    ``max_features`` most frequent features. The product of the two bounds the data collected to the
    driver. Trusted texts should be representative of high-quality text. Unless ``prior`` is given,
    it is estimated with a ranking model fitted on half the sample, at the cost of one more pass
    over the corpus.

    Null, duplicate and unknown trusted ids are harmless, and texts with no words are excluded. If
    no trusted document has any words, every text with words scores 0.5.
    """
    texts = select_keyed_texts(docs).filter(col("text").rlike(r"\S"))
    trusted_ids = write_through(
        trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    keys = write_through(lookup(texts.select(*DOC_KEY), trusted_ids, "doc_id", "left"))
    positives, unlabelled = (
        _sample_keys(df, sample_rows, seed + label).withColumn("positive", lit(label))
        for label, df in ((True, keys.filter("trusted")), (False, keys))
    )
    sample = write_through(positives.union(unlabelled))
    if sample.filter("positive").isEmpty():
        return QualityModel(prior=prior or 0.5)
    columns, examples = _build_training_examples(
        texts, broadcast_if_small(sample, 2 * sample_rows), max_features
    )

    def fit(train_set: pa.Table, class_prior: float) -> QualityModel:
        is_positive = train_set["positive"].to_numpy()
        if is_positive.all() or not is_positive.any():
            return QualityModel(prior=class_prior)
        weights, intercept = minimise_risk(
            _to_sparse_rows(train_set),
            is_positive,
            len(columns),
            _PRIOR_MARGIN * class_prior,
            penalty,
            seed,
        )
        return QualityModel(
            tuple(columns.tolist()), tuple(weights.tolist()), intercept, class_prior
        )

    if prior is None:
        ranking_model = fit(examples.filter(examples["text_hash"].to_numpy() < 0), 0.5)
        train_keys = broadcast_if_small(sample.filter("text_hash < 0"), 2 * sample_rows)
        scored = lookup(
            score_quality(texts, ranking_model), trusted_ids, "doc_id", "left"
        )
        prior = _estimate_prior(scored, train_keys)
    return fit(examples, prior)


def _sample_keys(keys: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` keys by seeded priority, prefiltering to keep the sort small."""
    priority = ticket(seed, *DOC_KEY)
    fraction = 2 * size / max(keys.count(), 1)
    candidates = keys.filter(1 - exp(-priority) < fraction).select(*DOC_KEY).distinct()
    return candidates.orderBy(priority, *DOC_KEY).limit(size)


def _build_training_examples(
    texts: DataFrame, sample: DataFrame, max_features: int
) -> tuple[np.ndarray, pa.Table]:
    """Return the sample's most frequent features, and its rows with only those, reindexed from 0."""
    sampled_texts = lookup(texts, sample, DOC_KEY, null_is_key=True).dropDuplicates(
        list(_EXAMPLE_COLUMNS)
    )
    featurised = write_through(
        map_chunks(
            sampled_texts, _featurise_chunk, _EXAMPLE_SCHEMA, chunk_bytes=_CHUNK_BYTES
        )
    )
    feature_counts = (
        featurised.select(explode("columns").alias("column")).groupBy("column").count()
    )
    top_features = (
        feature_counts.orderBy(desc("count"), "column").limit(max_features).toArrow()
    )
    columns = np.sort(top_features["column"].to_numpy())
    examples = map_chunks(
        featurised, partial(_select_chunk_features, columns), _EXAMPLE_SCHEMA
    ).toArrow()
    return columns, examples.sort_by([(name, "ascending") for name in _EXAMPLE_COLUMNS])


def _estimate_prior(scored: DataFrame, train_keys: DataFrame) -> float:
    """Estimate the class prior from held-out rows, as scores on ``train_keys`` are biased."""
    held_out = lookup(
        scored,
        train_keys.filter("NOT positive"),
        DOC_KEY,
        "left_anti",
        null_is_key=True,
    )
    flagged = lookup(
        held_out, train_keys.filter("positive"), DOC_KEY, "left", null_is_key=True
    )
    bins = flagged.groupBy(floor(col("score") * _SCORE_BINS))
    counts = bins.agg(
        count("*"), count_if(col("trusted") & isnull("positive"))
    ).collect()
    _, total_counts, trusted_counts = np.reshape(
        sorted(counts, reverse=True), (-1, 3)
    ).T
    return (
        estimate_best_bin_prior(total_counts, trusted_counts)
        if trusted_counts.any()
        else 0.5
    )


def _score_chunk(model: QualityModel, chunk: pa.RecordBatch) -> dict:
    weights = np.zeros(NUM_FEATURES)
    rows = extract_text_features(chunk["text"])
    weights[list(model.columns)] = model.weights
    scores = sigmoid(rows.times(weights) + model.intercept) * (
        rows.lengths > len(METRIC_NAMES)
    )
    return {name: chunk[name] for name in DOC_KEY} | {"score": scores}


def _featurise_chunk(chunk: pa.RecordBatch) -> dict:
    return _to_examples(chunk, extract_text_features(chunk["text"]))


def _select_chunk_features(columns: np.ndarray, chunk: pa.RecordBatch) -> dict:
    rows = _to_sparse_rows(pa.table(chunk))
    mask = np.isin(rows.columns, columns)
    lengths = np.add.reduceat(
        mask, lengths_to_offsets(rows.lengths)[:-1], dtype=np.int64
    )
    indices = np.searchsorted(columns, rows.columns[mask]).astype(np.int32)
    return _to_examples(chunk, SparseRows(indices, rows.values[mask], lengths))


def _to_examples(chunk: pa.RecordBatch, rows: SparseRows) -> dict:
    to_list_array = partial(pa.ListArray.from_arrays, lengths_to_offsets(rows.lengths))
    features = {
        "columns": to_list_array(rows.columns),
        "values": to_list_array(rows.values),
    }
    return {name: chunk[name] for name in _EXAMPLE_COLUMNS} | features


def _to_sparse_rows(examples: pa.Table) -> SparseRows:
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    arrays = columns.flatten(), values.flatten(), columns.value_lengths()
    return SparseRows(*(array.to_numpy() for array in arrays))
