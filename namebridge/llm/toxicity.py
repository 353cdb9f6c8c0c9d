"""Multi-label toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Each classifier in the chain is a logistic regression on word counts and on the probabilities from all earlier
classifiers. Training uses out-of-fold probabilities, so each classifier weights its predecessors according to how
well they perform on unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from namebridge.llm import logistic
from namebridge.llm.frames import bounded_sample, stored, text_or_empty
from namebridge.llm.logistic import SparseMatrix
from namebridge.llm.words import WordHasher, to_list_array, make_word_udf
from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_L2_PENALTY = 1.0
# Log-count ratios are shrunk by this many standard errors; a word is informative to the extent its ratio stays above 0.
_Z_SCORE = 2.0


@dataclass(frozen=True)
class ClassifierChain:
    """A trained classifier chain with one weight vector per category, in chain order.

    Each vector covers the vocabulary ``words``, the text length, the earlier probabilities and the intercept.
    """

    categories: tuple[str, ...]
    words: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, features: SparseMatrix) -> list[np.ndarray]:
        """Predict each category's probabilities from the features and the predictions for earlier categories."""
        predictions = []
        for weights in self.weights:
            predictions.append(features.probabilities(weights))
            features = features.with_column(len(weights) - 1, predictions[-1])
        return predictions

    def probabilities(self, text: Column) -> Column:
        """Return a struct column with each category's probability for a non-null text."""

        def score_batch(texts: pa.Array, hasher: WordHasher) -> pa.StructArray:
            return pa.StructArray.from_arrays(
                self.predict(_extract_features(texts, hasher, self.words)),
                self.categories,
            )

        fields = ",".join(f"`{category}`:double" for category in self.categories)
        return make_word_udf(score_batch, f"struct<{fields}>", symbols=True)(text)


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 40_000,
    num_folds: int = 3,
    max_bytes: int = 96 << 20,
) -> ClassifierChain:
    """Fit a chain from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, a 0/1 column per category).

    Trains on a deterministic sample of whole labelled texts, capped at ``max_examples`` texts and ``max_bytes`` in
    total, which bounds training memory regardless of text length. The vocabulary includes every word that is
    informative for a category in that sample. Duplicate texts are merged into one example, which is positive for a
    category if any of their labels is. A null label excludes the example for that category only. A category with no
    positive examples, as with empty input, is never predicted.
    """
    label_cols = [f"label{i}" for i in range(len(categories))]
    label_exprs = [
        labels[category].cast("boolean").cast("int").alias(name)
        for category, name in zip(categories, label_cols)
    ]
    sampled = bounded_sample(
        labels.select("doc_id", *label_exprs)
        .dropna(how="all", subset=label_cols)
        .distinct(),
        max_examples,
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(
        *[F.max(name).alias(name) for name in label_cols]
    )
    examples = stored(
        deduplicated.withColumn("text_hash", xxhash64("text")), "examples"
    )
    # Duplicate ids can fan out to more texts than labels. Feature selection must use exactly the training examples.
    examples = _sample_examples(examples, max_examples, max_bytes).withColumn(
        "fold", pmod("text_hash", num_folds)
    )
    vocabulary = _select_informative_words(examples, label_cols, num_folds)

    def featurize_batch(texts: pa.Array, hasher: WordHasher) -> pa.StructArray:
        return _features_to_structs(_extract_features(texts, hasher, vocabulary))

    features_udf = make_word_udf(
        featurize_batch, "struct<columns:array<int>,values:array<float>>", symbols=True
    )
    featurized = examples.select(
        "text_hash", "fold", *label_cols, features_udf("text").alias("features")
    )
    features, targets, fold_ids = _to_training_arrays(
        featurized.toArrow().sort_by("text_hash").flatten(), label_cols
    )
    pa.default_memory_pool().release_unused()
    weights = fit_chain(features, len(vocabulary), targets, fold_ids)
    return ClassifierChain(tuple(categories), vocabulary, weights)


def fit_chain(
    features: SparseMatrix,
    vocab_size: int,
    targets: Sequence[np.ndarray],
    fold_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Fit and return each classifier's weights, training later ones on earlier ones' out-of-fold probabilities."""
    weights = []
    for num_features, labels in enumerate(targets, vocab_size + 1):
        weights.append(
            _fit_nb_logistic_regression(features, vocab_size, num_features, labels)
        )
        if len(weights) < len(targets):
            oof_probabilities = np.zeros(features.height)
            for fold in np.unique(fold_ids):
                fold_weights = _fit_nb_logistic_regression(
                    features,
                    vocab_size,
                    num_features,
                    np.where(fold_ids == fold, np.nan, labels),
                )
                oof_probabilities = np.where(
                    fold_ids == fold,
                    features.probabilities(fold_weights),
                    oof_probabilities,
                )
            features = features.with_column(num_features, oof_probabilities)
    return tuple(weights)


def score_documents(
    documents: DataFrame,
    chain: ClassifierChain,
    rejected_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, a ``toxic`` flag and ``p_<category>`` for all categories, for each row of ``documents``.

    A document is toxic if the probability of any rejected category exceeds the threshold. Texts are scored in full,
    with nulls treated as empty. Scores do not depend on ids, so identical texts get identical results. Empty input
    returns no rows, and other columns are ignored.
    """
    scored = documents.select("doc_id", chain.probabilities(text_or_empty()).alias("p"))
    is_toxic = _exceeds_threshold(col("p"), rejected_categories, threshold).alias(
        "toxic"
    )
    return scored.select(
        "doc_id",
        is_toxic,
        *[col("p")[name].alias(f"p_{name}") for name in chain.categories],
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    rejected_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out documents that ``score_documents`` flags as toxic. Preserves all columns and requires no shuffle."""
    return documents.filter(
        ~_exceeds_threshold(
            chain.probabilities(text_or_empty()), rejected_categories, threshold
        )
    )


def _exceeds_threshold(
    probabilities: Column, categories: Sequence[str], threshold: float
) -> Column:
    return array_max(array(*[probabilities[name] for name in categories])) > threshold


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return the examples with the lowest ``text_hash`` values, up to the row and byte limits."""
    eligible = examples.filter(octet_length("text") <= max_bytes)
    candidates = (
        eligible.select("text_hash", octet_length("text"))
        .orderBy("text_hash")
        .limit(max_examples)
    )
    hashes, sizes = (column.to_numpy() for column in candidates.toArrow().columns)
    sampled_hashes = hashes[np.cumsum(sizes, dtype=np.int64) <= max_bytes]
    return eligible.filter(
        col("text_hash") <= max(sampled_hashes.tolist(), default=None)
    )


def _select_informative_words(
    examples: DataFrame, label_cols: Sequence[str], num_folds: int
) -> np.ndarray:
    """Return the sorted hashes of words that are informative in any fit of the chain. All others would get weight 0."""
    hash_words = make_word_udf(
        lambda texts, hasher: to_list_array(*hasher(texts), len(texts)),
        "array<bigint>",
        symbols=True,
    )
    targets = [col(name) for name in label_cols]
    targets += [
        when(col("fold") != fold, col(name))
        for name in label_cols[:-1]
        for fold in range(num_folds)
    ]
    counts = array(
        *[array(count_if(labels == 0), count_if(labels == 1)) for labels in targets]
    ).alias("counts")
    scores = [
        _shrunk_log_count_ratio(
            col("counts")[i][0], col("counts")[i][1], lit(neg_total), lit(pos_total)
        )
        for i, (neg_total, pos_total) in enumerate(examples.agg(counts).first()[0])
    ]
    occurrences = examples.select(
        "fold", *label_cols, explode(array_distinct(hash_words("text"))).alias("word")
    )
    informative = (
        occurrences.groupBy("word").agg(counts).filter(array_max(array(*scores)) > 0)
    )
    return np.sort(
        informative.select("word").toArrow()["word"].to_numpy().view(np.uint64)
    )


def _shrunk_log_count_ratio[T: (Column, np.ndarray)](
    neg_freq: T, pos_freq: T, neg_total: T, pos_total: T
) -> T:
    """Return a word's log-count ratio minus its margin of error, given its document frequency in each class."""
    log, sqrt = (F.log, F.sqrt) if isinstance(pos_freq, Column) else (np.log, np.sqrt)
    neg_freq = neg_freq + 0.5
    pos_freq = pos_freq + 0.5
    ratio = log(pos_freq / (pos_total + 1)) - log(neg_freq / (neg_total + 1))
    return ratio - _Z_SCORE * sqrt(1 / pos_freq + 1 / neg_freq)


def _extract_features(
    texts: pa.Array, hasher: WordHasher, vocabulary: np.ndarray
) -> SparseMatrix:
    """Return each text's log1p term counts over the sorted ``vocabulary``, followed by its log1p total word count."""
    hashes, row_indices = hasher(texts)
    columns = _places(hashes, vocabulary)
    in_vocab = np.flatnonzero(columns >= 0)
    flat_indices, counts = np.unique(
        row_indices[in_vocab] * (len(vocabulary) + 1) + columns[in_vocab],
        return_counts=True,
    )
    features = SparseMatrix(
        *np.divmod(flat_indices, len(vocabulary) + 1), np.log1p(counts), len(texts)
    )
    return features.with_column(
        len(vocabulary), np.log1p(np.bincount(row_indices, minlength=len(texts)))
    )


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted ``vocabulary``, or -1 if it is absent.

    Binary search avoids building a hash table of the whole vocabulary for every slice.
    """
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = np.searchsorted(vocabulary, distinct)
    return np.where(vocabulary.take(indices, mode="clip") == distinct, indices, -1)[
        encoded.indices.to_numpy()
    ]


def _features_to_structs(features: SparseMatrix) -> pa.StructArray:
    order = np.argsort(features.rows, kind="stable")
    fields = features.columns[order].astype(np.int32), features.values[order].astype(
        np.float32
    )
    lists = [
        to_list_array(field, features.rows[order], features.height) for field in fields
    ]
    return pa.StructArray.from_arrays(lists, ["columns", "values"])


def _to_training_arrays(
    table: pa.Table, label_cols: Sequence[str]
) -> tuple[SparseMatrix, list[np.ndarray], np.ndarray]:
    """Convert the examples to features, labels and fold ids, using 32-bit indices to reduce training memory."""
    features = SparseMatrix(
        np.repeat(
            np.arange(len(table), dtype=np.int32),
            pc.list_value_length(table["features.columns"]).to_numpy(),
        ),
        *(
            pc.list_flatten(table[f"features.{field}"]).to_numpy()
            for field in ("columns", "values")
        ),
        len(table),
    )
    return (
        features,
        [table[name].cast(pa.float64()).to_numpy() for name in label_cols],
        table["fold"].to_numpy(),
    )


def _fit_nb_logistic_regression(
    features: SparseMatrix, vocab_size: int, num_features: int, labels: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with word features scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""
    if not np.any(labels == 1):
        return np.append(np.zeros(num_features), -np.inf)
    neg_freq, pos_freq = (
        np.bincount(
            features.columns[(labels == label)[features.rows]], None, num_features
        )
        for label in (0, 1)
    )
    scales = np.maximum(
        _shrunk_log_count_ratio(
            neg_freq, pos_freq, np.sum(labels == 0), np.sum(labels == 1)
        ),
        0,
    )
    scales[vocab_size:] = 1
    mask = (scales > 0)[features.columns] & ~np.isnan(labels)[features.rows]
    rows = features.rows[mask]
    columns = features.columns[mask]
    scaled = SparseMatrix(
        rows, columns, features.values[mask] * scales[columns], features.height
    )
    return logistic.fit(scaled, num_features, labels, _L2_PENALTY) * np.append(
        scales, 1
    )
