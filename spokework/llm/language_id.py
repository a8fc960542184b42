"""Two-stage language identification: predict the family, then the language within it.

Each stage is a vote among one-versus-one linear support vector machines (SVMs) over hashed
character n-grams. The classifier for two related languages is trained on just those two, so its
weights concentrate on the features that distinguish them.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.llm.arrays import rolling_hashes
from spokework.llm.texts import (
    normalize_code_points,
    map_texts,
    quoted_col,
    slices,
    repartition_if_small,
    sanitize_text,
    select_id_and_text,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 100

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_NGRAM_LENGTHS = (1, 2, 3, 4)
_FEATURE_BITS = 15
_CHARS_AT_ONCE = 2**16
_EXCERPT_CHARS = (12, 24, 60)
_SVM_PENALTY = 2.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.1
# Maps a margin to a confidence: 0.5 on the decision boundary and 0.98 at the edge of the margin.
_SIGMOID_SLOPE = 4.0

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVersusOne:
    """One linear SVM per pair of labels, with the first label as the positive class."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Mapping[str, Sequence[Features]]) -> "OneVersusOne":
        """Train the pairwise classifiers on examples grouped by label."""
        labels = sorted(examples)
        pairs = list(combinations(range(len(labels)), 2))
        weights = np.zeros((2**_FEATURE_BITS, len(pairs)), np.float32)
        for pair_index, (first, second) in enumerate(pairs):
            weights[:, pair_index] = _fit_svm(
                examples[labels[first]], examples[labels[second]]
            )
        return cls(labels, pairs, weights)

    def predict(self, features: Features) -> tuple[str, float]:
        """Return the label with the most pairwise votes and a confidence from its minimum margin.

        Ties are broken by the larger minimum margin, then alphabetically.
        """
        indices, values = features
        margins_by_label = [[] for _ in self.labels]
        pair_margins = (values @ self.weights.take(indices, axis=0)).tolist()
        for (first, second), margin in zip(self.pairs, pair_margins):
            margins_by_label[first].append(margin)
            margins_by_label[second].append(-margin)
        scores = [
            (sum(m > 0 for m in margins), min(margins, default=np.inf))
            for margins in margins_by_label
        ]
        best = max(scores)
        return self.labels[scores.index(best)], float(
            1 / (1 + np.exp(-_SIGMOID_SLOPE * best[1]))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family.

    Model size depends only on the set of languages. `alphabet` is a mask of the unigram features
    seen in training.
    """

    between: OneVersusOne
    within: dict[str, OneVersusOne]
    alphabet: np.ndarray

    def predict(self, ngrams: np.ndarray) -> tuple[str, float, str | None]:
        """Return the predicted language, a confidence from 0 to 1, and the language family.

        Voting always produces a label, even for text in an unseen script, so the confidence is
        scaled by the fraction of letters that are in the training alphabet.
        """
        features = _vectorize_ngrams(ngrams)
        if not self.within or not len(features[0]):
            return UNDETERMINED, 0.0, None
        family, family_confidence = self.between.predict(features)
        language, confidence = self.within[family].predict(features)
        return (
            language,
            family_confidence * confidence * self._known_share(ngrams[0]),
            family,
        )

    def _known_share(self, unigrams: np.ndarray) -> float:
        """Return the fraction of letters seen in training.

        Relies on normalised text containing only letters and spaces, and ending in a space.
        """
        letter_count = np.count_nonzero(unigrams != unigrams[-1])
        return 1 - np.count_nonzero(~self.alphabet[unigrams]) / max(letter_count, 1)


def fit_language_model(
    labelled_docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 750,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on up to `texts_per_language` distinct texts for each of up to `MAX_LANGUAGES` labels.

    Each language's texts are hashed into `texts_per_language` strata, and the text with the lowest
    hash is sampled from each. The sample is therefore deduplicated and independent of ids and row
    order. Each text is used in full and augmented with a few excerpts to improve accuracy on short
    texts. Rows with no label or no letters are dropped; if none remain, the model predicts
    `UNDETERMINED` for every text.
    """
    training_df = labelled_docs.select(
        quoted_col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    ).filter(F.col("lang").isNotNull())
    schema = "lang string, draw long, part long, indices binary, values binary, letters binary"
    sample = (
        _stratified_sample(training_df, texts_per_language)
        .mapInArrow(_build_training_examples, schema)
        .toArrow()
    )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    examples: dict[str, dict[str, list[Features]]] = {}
    alphabet = np.zeros(2**_FEATURE_BITS, bool)
    sort_keys = [(name, "ascending") for name in ("lang", "draw", "part")]
    for row in sample.sort_by(sort_keys).to_pylist():
        language = row["lang"]
        family = family_by_code.get(re.split("[-_]", language.lower())[0], language)
        indices = np.frombuffer(row["indices"], np.uint16)
        features = indices, np.frombuffer(row["values"], np.float32)
        examples.setdefault(family, {}).setdefault(language, []).append(features)
        alphabet[np.frombuffer(row["letters"], np.uint16)] = True
    family_examples = {
        family: sum(by_language.values(), [])
        for family, by_language in examples.items()
    }
    language_classifiers = {
        family: OneVersusOne.fit(by_language)
        for family, by_language in examples.items()
    }
    return LanguageModel(
        OneVersusOne.fit(family_examples), language_classifiers, alphabet
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1) and `family` for each input row.

    Predictions use the full text and no other column. Text that is null or has no letters is
    labelled `und`, with score 0 and a null family. The score is reduced by the fraction of letters
    unseen in training. Null ids and duplicate rows are preserved; empty input gives empty output.
    """
    prediction = _predict_language(model, F.col("text"))
    texts_df = select_id_and_text(docs, id_column, text_column)
    return texts_df.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows identified as one of `languages` with a score of at least `min_score`.

    All columns are preserved. By default, any language the model was trained on is accepted. Rows
    with an undetermined language are always dropped.
    """
    prediction = _predict_language(model, sanitize_text(text_column))
    is_accepted = F.col("found.family").isNotNull() & (
        F.col("found.score") >= min_score
    )
    if languages is not None:
        is_accepted &= F.col("found.lang_pred").isin(*languages)
    predictions_df = repartition_if_small(docs).select(
        F.struct("*").alias("row"), prediction.alias("found")
    )
    return predictions_df.filter(is_accepted).select("row.*")


def _predict_language(model: LanguageModel, text: Column) -> Column:
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(ngrams) for ngrams in _hash_ngrams(texts)], result_type
        )

    return map_texts(
        predict_batch, "lang_pred string, score double, family string", text
    )


def _stratified_sample(df: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample the text with the lowest hash in each stratum of each language.

    Hashes are aggregated map-side, so only the sampled texts are shuffled.
    """
    if (language_count := df.select("lang").distinct().count()) > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name {language_count} languages; at most {MAX_LANGUAGES} fit"
        )
    df = df.filter(F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    strata = df.groupBy("lang", F.pmod("draw", F.lit(texts_per_language)))
    min_hashes_df = strata.agg(F.min("draw").alias("draw"))
    return df.join(F.broadcast(min_hashes_df), ["lang", "draw"], "left_semi").distinct()


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.select(["lang", "draw"]).to_pylist()
        for offset, texts in slices(batch["text"]):
            examples = []
            for row_index, ngrams in enumerate(_hash_ngrams(texts), offset):
                rng = np.random.default_rng(labels[row_index]["draw"] % 2**64)
                starts = rng.integers(
                    np.maximum(ngrams.shape[1] - np.array(_EXCERPT_CHARS), 1)
                )
                excerpts = [
                    ngrams[:, start : start + n]
                    for start, n in zip(starts, _EXCERPT_CHARS)
                ]
                for part, part_ngrams in enumerate([ngrams, *excerpts]):
                    indices, values = _vectorize_ngrams(part_ngrams)
                    vector = {"indices": indices.astype(np.uint16), "values": values}
                    vector["letters"] = np.unique(part_ngrams[0])
                    serialized = {
                        name: array.tobytes() for name, array in vector.items()
                    }
                    examples.append(labels[row_index] | {"part": part} | serialized)
            yield pa.RecordBatch.from_pylist(examples)


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a matrix of hashed features per text, by n-gram length (rows) and position (columns).

    Feature 0 is padding for positions where the n-gram would extend past the end of the text.
    """
    code_points, offsets = normalize_code_points(texts, np.strings.isalpha)
    features = np.zeros((len(_NGRAM_LENGTHS), len(code_points)), np.uint16)
    for row, length in zip(features, _NGRAM_LENGTHS):
        for pos in range(0, len(code_points), _CHARS_AT_ONCE):
            hashes = rolling_hashes(
                code_points[pos : pos + _CHARS_AT_ONCE + length - 1], length
            )
            row[pos : pos + len(hashes)] = hashes >> np.uint64(64 - _FEATURE_BITS)
        padding_positions = (offsets[1:, None] - np.arange(1, length)).ravel()
        row[padding_positions[padding_positions >= 0]] = 0
    return (features[:, start:stop] for start, stop in pairwise(offsets.tolist()))


def _vectorize_ngrams(ngrams: np.ndarray) -> Features:
    """Return the square roots of the relative n-gram frequencies as a sparse unit vector."""
    counts = np.bincount(ngrams[:, :_CHARS_AT_ONCE].ravel(), minlength=2**_FEATURE_BITS)
    for pos in range(_CHARS_AT_ONCE, ngrams.shape[1], _CHARS_AT_ONCE):
        counts += np.bincount(
            ngrams[:, pos : pos + _CHARS_AT_ONCE].ravel(), minlength=len(counts)
        )
    counts[0] = 0
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(counts / counts.sum())


def _fit_svm(
    positives: Sequence[Features], negatives: Sequence[Features]
) -> np.ndarray:
    """Fit linear SVM weights by minimising the squared hinge loss with dual coordinate descent."""
    examples = [*positives, *((indices, -values) for indices, values in negatives)]
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * _SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
