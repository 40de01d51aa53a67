"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Labelled texts are split into folds, and a lexicon of toxic words and stems is learned with each fold held out.
Training features use these out-of-fold weights to avoid target leakage, so the trees learn how well the lexicon
generalizes to unseen text. The trees are fitted on all folds but one, which is held out for calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from termwise.llm.batches import limit_arrow_batch_size, read_ahead
from termwise.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    pack_row_struct,
    stored,
    text_or_empty,
)
from termwise.llm.toxicity_features import Lexicon, dense_features, word_frequencies
from termwise.session import checkpointed, create_local_df

FOLDS = 4
_CALIBRATION_FOLD = 0
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
]
_PRIOR_TEXTS = 3
_MIN_WORD_WEIGHT = 0.45
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If ``trees`` is None, every text is scored as ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_lexicon_size: int = 20_000,
    trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_examples`` documents found in ``labels`` (doc_id, toxic).

    The lexicon is sent to every task, so it is limited to the top ``max_lexicon_size`` words and stems by weight.

    Label rows containing nulls are dropped, and conflicting labels resolve to toxic. Identical texts are deduplicated
    and labelled toxic if any copy is. If the training folds lack either class, the model predicts the base rate: the
    fraction of toxic examples, or 0 if there are no examples.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    examples = stored(
        texts.join(
            broadcast_if_small(bounded_sample(valid_labels, max_examples)), "doc_id"
        )
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", pmod(xxhash64("text"), lit(FOLDS)))
    )
    counts = np.zeros((2, FOLDS), int)
    for label, fold, count in examples.groupBy("label", "fold").count().collect():
        counts[label, fold] = count
    base_rate = float(counts[1].sum() / max(counts.sum(), 1))
    if not np.delete(counts, _CALIBRATION_FOLD, axis=1).any(axis=1).all():
        return ToxicityModel(base_rate)

    lexicon = _learn_lexicon(examples, base_rate, max_lexicon_size)
    features_df = examples.select(
        "label", "fold", _features(col("text"), col("fold"), lexicon).alias("values")
    )
    # Deterministic partitioning and row order make the tree bins, and therefore the fit, reproducible.
    partitioned_df = features_df.repartition(
        int(counts.sum()) // _EXAMPLES_PER_TASK + 2, "values"
    )
    prepared_df = checkpointed(
        partitioned_df.sortWithinPartitions("values", "label", "fold")
    )
    prepared_df = prepared_df.withColumn("features", array_to_vector("values"))
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.2, maxBins=64, seed=0
    )
    gbt = classifier.fit(prepared_df.filter(col("fold") != _CALIBRATION_FOLD))
    holdout = _with_raw_score(
        prepared_df.filter(col("fold") == _CALIBRATION_FOLD), gbt
    ).select("raw_score", "label")
    # Anchor both endpoints so the calibration curve still increases if the calibration fold lacks a class.
    anchors = create_local_df(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    points = (
        holdout.union(anchors)
        .groupBy("raw_score")
        .agg(avg("label").alias("label"), F.count("*").alias("texts"))
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", weightCol="texts", predictionCol="score"
    ).fit(points)
    return ToxicityModel(base_rate, lexicon, gbt, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that the text is toxic.

    Texts are never truncated. Null text is treated as empty and scored normally from an all-zero feature vector.
    Only ``text`` is read, so identical texts get the same score and nulls in other columns pass through. Empty input
    produces empty output.
    """
    packed_df = pack_row_struct(docs, "score")
    if model.trees is None:
        return packed_df.select("row.*", lit(model.base_rate).alias("score"))
    limit_arrow_batch_size(docs.sparkSession)
    features = _features(
        make_valid_utf8(text_or_empty("row.text")), lit(FOLDS), model.lexicon
    )
    scored_df = _with_raw_score(
        packed_df.withColumn("features", array_to_vector(features)), model.trees
    )
    return model.calibration.transform(scored_df).select("row.*", "score")


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "raw_score", vector_to_array("probability")[1]
    )


def _features(text: Column, holdout_fold: Column, lexicon: Lexicon) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array, holdout_folds: pa.Array) -> pa.Array:
        return pa.array(
            list(dense_features(texts, holdout_folds.to_numpy(), lexicon)),
            pa.list_(pa.float64()),
        )

    return toxicity_features(text, holdout_fold)


def _learn_lexicon(examples: DataFrame, base_rate: float, max_size: int) -> Lexicon:
    """Learn a lexicon whose weight column ``i`` excludes fold ``i``; the last column uses all folds.

    A word's weight is the smoothed toxic rate of the texts containing it, rescaled so that ``base_rate`` maps to 0
    and a rate of 1 maps to 1.
    """

    def word_weight(holdout_fold: int) -> Column:
        clean, toxic = (
            sum(col(f"{label}_{i}") for i in range(FOLDS) if i != holdout_fold)
            for label in ("clean", "toxic")
        )
        toxic_rate = (toxic + _PRIOR_TEXTS * base_rate) / (toxic + clean + _PRIOR_TEXTS)
        lift = (toxic_rate - base_rate) / (1 - base_rate)
        return when(lift >= _MIN_WORD_WEIGHT, lift).otherwise(0.0)

    texts = examples.select("text", (col("label") * FOLDS + col("fold")).alias("cell"))
    counts = texts.mapInArrow(
        _count_words,
        ", ".join(["word string", *(f"{name} long" for name in _LABEL_FOLD_COLUMNS)]),
    )
    totals = (
        counts.filter("word != ''")
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in _LABEL_FOLD_COLUMNS))
    )
    weights_df = totals.select(
        "word", array(*map(word_weight, range(FOLDS + 1))).alias("weights")
    )
    max_weight = array_max("weights")
    top_words = (
        weights_df.filter(max_weight > 0)
        .orderBy(max_weight.desc(), "word")
        .limit(max_size)
        .toArrow()
    )
    weights = (
        top_words["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FOLDS + 1)
    )
    return Lexicon(top_words["word"].combine_chunks(), weights)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in read_ahead(batches):
        for words, counts in word_frequencies(
            batch["text"], batch["cell"].to_numpy(), len(_LABEL_FOLD_COLUMNS)
        ):
            yield pa.record_batch([words, *counts.T], ["word", *_LABEL_FOLD_COLUMNS])
