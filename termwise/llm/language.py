"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. The examples of each language
are clustered with spherical k-means, so that scripts, dialects and registers get separate centroids. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count,
    count_distinct,
    explode,
    make_valid_utf8,
)

from termwise.errors import TooLargeError
from termwise.llm.batches import limit_arrow_batch_size, read_ahead
from termwise.llm.frames import bounded_sample, pack_row_struct, stored, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 400
_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 14
_DIMENSIONS = _MAX_NGRAM_LENGTH << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_PER_CENTROID = 16
_CLUSTERING_ROUNDS = 10
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_NGRAM_COUNTS_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier. Column ``i`` of ``centroids`` corresponds to ``languages[i]``.

    Short texts have low similarity to every centroid, so ``typical`` stores a calibration curve per language: the
    expected cosine similarity as a function of the logarithm of the number of distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: dict[str, tuple[list[float], list[float]]]

    def classify(self, text: str, min_closeness: float) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity, and whether the text is rejected."""
        buckets, counts = count_ngrams(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, not len(buckets)
        similarities = _normalized_tfidf(
            buckets, counts, self.idf
        ) @ self.centroids.take(buckets, axis=0)
        nearest_idx = similarities.argmax()
        language = self.languages[nearest_idx]
        similarity = min(float(similarities[nearest_idx]), 1.0)
        expected_similarity = np.interp(np.log2(len(buckets)), *self.typical[language])
        return (
            language,
            similarity,
            bool(similarity < min_closeness * expected_similarity),
        )


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 2000, centroids: int = 4
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per ``lang``, using at most ``examples_per_language`` full texts for each.

    Rows with a null language or no letters are ignored, and duplicates count once. With no examples, the model has no
    languages. More than ``MAX_LANGUAGES`` languages raise ``TooLargeError``, since the model is sent to every task.
    """
    if examples_per_language < 1 or centroids < 1:
        raise ValueError("Need at least one example and one centroid per language.")
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("struct<buckets: array<int>, counts: array<int>>")
    def count_ngrams_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in read_ahead(batches):
            yield pa.array(
                [count_ngrams(text.as_py()) for text in texts], _NGRAM_COUNTS_TYPE
            )

    sample_df = bounded_sample(
        docs.filter("lang IS NOT NULL").select("lang", "text"),
        examples_per_language,
        ["lang"],
    )
    ngrams_df = sample_df.select(
        "lang", count_ngrams_udf(make_valid_utf8(text_or_empty())).alias("grams")
    )
    examples_df = (
        stored(ngrams_df).select("lang", "grams.*").filter("size(buckets) > 0")
    )
    num_examples, num_languages = examples_df.agg(
        count("*"), count_distinct("lang")
    ).first()
    if num_languages > MAX_LANGUAGES:
        raise TooLargeError(f"Found more than {MAX_LANGUAGES} languages.")
    bucket_counts = (
        examples_df.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    doc_frequency = np.bincount(
        bucket_counts["bucket"].to_numpy(),
        bucket_counts["count"].to_numpy(),
        _DIMENSIONS,
    )
    idf = (np.log((1 + num_examples) / (1 + doc_frequency)) + 1).astype(np.float32)
    centroids_df = examples_df.groupBy("lang").applyInArrow(
        lambda group: _fit_centroids(group, idf, centroids),
        "lang string, centroid array<float>, sizes array<double>, cosines array<double>",
    )
    centroid_table = centroids_df.toArrow().sort_by("lang")
    languages = centroid_table["lang"].to_pylist()
    centroid_matrix = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _DIMENSIONS)
        .T.copy()
    )
    curves = zip(
        centroid_table["sizes"].to_pylist(), centroid_table["cosines"].to_pylist()
    )
    return LanguageModel(idf, centroid_matrix, languages, dict(zip(languages, curves)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Add ``lang_pred`` (the predicted language), ``score`` (cosine similarity to its centroid) and ``rejected``.

    A text is rejected if its score is below ``min_closeness`` times the expected score for its language and size.

    Texts are never truncated. Null texts and texts with no letters are labeled ``und``, score 0 and are rejected. If
    the model has no languages, all other texts are also ``und`` but are not rejected. Ties go to the language that
    sorts first. Only ``text`` is read, so duplicate rows and nulls in other columns pass through. Empty input returns
    an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    predictions_df = pack_row_struct(docs, *_PREDICTION_TYPE.names).withColumn(
        "verdict", _predict_language("row.text", model, min_closeness)
    )
    return predictions_df.select("row.*", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, with the columns of ``docs``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(~_predict_language("text", model, min_closeness)["rejected"])


def _predict_language(
    column: str, model: LanguageModel, min_closeness: float
) -> Column:
    @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def classify_udf(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(
            [model.classify(text, min_closeness) for text in decoded], _PREDICTION_TYPE
        )

    return classify_udf(text_or_empty(column).cast("binary"))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-gram hash buckets and counts, after lowercasing and collapsing non-letter runs to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return np.empty(0, np.int32), np.empty(0, np.int32)
    code_points = np.where(is_letter, code_points, code_points[0])[
        np.append(True, is_letter[1:] | is_letter[:-1])
    ]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    buckets = []
    counts = []
    for order in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[order:]) * _HASH_MULTIPLIER
        histogram = np.unique_counts(hashes >> (32 - _BUCKET_BITS))
        buckets.append(histogram.values + (order << _BUCKET_BITS))
        counts.append(histogram.counts)
    return np.concatenate(buckets).astype(np.int32), np.concatenate(counts).astype(
        np.int32
    )


def _normalized_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    return weights / np.linalg.norm(weights)


def _fit_centroids(examples: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's bounded sample. Clusters are initialized by size for determinism."""
    rows = zip(examples["buckets"], examples["counts"])
    ngram_counts = [
        (buckets.values.to_numpy(), counts.values.to_numpy())
        for buckets, counts in rows
    ]
    ngram_counts.sort(
        key=lambda example: (
            len(example[0]),
            example[0].tobytes(),
            example[1].tobytes(),
        )
    )
    vectors = [
        (buckets, _normalized_tfidf(buckets, counts, idf))
        for buckets, counts in ngram_counts
    ]
    num_clusters = min(max_centroids, max(len(vectors) // _EXAMPLES_PER_CENTROID, 1))
    nearest_clusters = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(_CLUSTERING_ROUNDS):
        labels = np.unique_inverse(nearest_clusters).inverse_indices
        sums = np.zeros((_DIMENSIONS, labels.max() + 1))
        for (buckets, weights), cluster in zip(vectors, labels):
            sums[buckets, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        dot_products = np.array(
            [weights @ sums.take(buckets, axis=0) for buckets, weights in vectors]
        )
        nearest_clusters = (dot_products / norms).argmax(axis=1)
        if np.array_equal(nearest_clusters, labels):
            break
    # Leave-one-out similarity: exclude each example from its centroid so it is scored like unseen text.
    assigned_dots = dot_products[np.arange(len(vectors)), labels]
    similarities = np.clip(
        (assigned_dots - 1)
        / np.sqrt(np.maximum(norms[labels] ** 2 - 2 * assigned_dots + 1, 1)),
        0,
        1,
    )
    log_sizes, median_similarities = _median_curve(
        np.log2([len(buckets) for buckets, _ in vectors]), similarities
    )
    common_fields = {
        "lang": examples["lang"][0].as_py(),
        "sizes": log_sizes,
        "cosines": median_similarities,
    }
    centroid_table = pa.Table.from_pylist(
        [
            {**common_fields, "centroid": centroid}
            for centroid in (sums / norms).T.astype(np.float32, "C")
        ]
    )
    return centroid_table.select(["lang", "centroid", "sizes", "cosines"])


def _median_curve(
    log_sizes: np.ndarray, similarities: np.ndarray
) -> tuple[list[float], list[float]]:
    """Return the median log size and similarity for each power-of-two size bin, with the origin prepended."""
    bin_masks = [
        np.floor(log_sizes) == size_bin for size_bin in np.unique(np.floor(log_sizes))
    ]
    return tuple(
        [0.0, *(float(np.median(values[mask])) for mask in bin_masks)]
        for values in (log_sizes, similarities)
    )
