"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier with a linear support vector machine (SVM) per class pair.
The SVM for two similar languages is trained on only those two, so it learns the features that
distinguish them. Features are the character 1- to 4-grams of all the words in a text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, xxhash64

from lapstrata.frames import create_report_df
from lapstrata.llm.documents import document_id, sanitized_text
from lapstrata.llm.linear import SparseFeatures, fit_sigmoid, fit_svm
from lapstrata.llm.tasks import Columns, map_texts, ship_package_to_workers

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted languages are grouped into a single "other" family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4
# Each training row yields its full text plus one excerpt of each length to simulate short texts.
EXCERPT_CHARS = (12, 40, 150)
# Every Nth training row is held out from SVM fitting and used for probability calibration.
CALIBRATION_SHARE = 5

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Linear classifier with one weight column per class pair, giving log-odds for the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def winner(self, vector: SparseFeatures) -> tuple[str, float]:
        """Return the most likely class and its probability, estimated by pairwise coupling.

        Ties resolve to the earliest class.
        """
        indices, values = vector
        margins = np.zeros((len(self.classes),) * 2)
        margins[_pairs(len(self.classes))] = values @ self.weights.take(indices, axis=0)
        probs = np.exp(-np.logaddexp.reduce(margins.T - margins, axis=1))
        return self.classes[probs.argmax()], float(probs.max() / probs.sum())


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> dict:
        if not self.within or not any(map(str.isalpha, text)):
            return {"lang_pred": UNDETERMINED, "score": 0.0, "family": None}
        vector = ngram_vector(text)
        family, family_prob = self.families.winner(vector)
        language, language_prob = self.within[family].winner(vector)
        return {
            "lang_pred": language,
            "score": family_prob * language_prob,
            "family": family,
        }


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 4000,
    cost: float = 1.0,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_rows`` rows, split equally by language.

    Rows are sampled and deduplicated by text hash, so the model is independent of row order and
    partitioning. Rows with a null language or no letters are ignored. If no valid rows remain,
    the model predicts ``und`` for every text. Each pairwise SVM is fitted in a Spark task.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.select("lang", sanitized_text(labelled_df)).dropna()
    valid_df = valid_df.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    lang_counts = dict(
        valid_df.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family = defaultdict(list)
    for language in sorted(lang_counts):
        langs_by_family[family_by_lang.get(language, "other")].append(language)

    class_maps = [
        langs_by_family,
        *({code: [code] for code in codes} for codes in langs_by_family.values()),
    ]
    pair_labels = [
        (classifier_idx, pair_idx, language, sign)
        for classifier_idx, classes in enumerate(class_maps)
        for pair_idx, pair in enumerate(combinations(classes.values(), 2))
        for languages, sign in zip(pair, (1, -1))
        for language in languages
    ]
    weights = [
        np.zeros((1 << FEATURE_BITS, len(_pairs(len(classes))[0])), np.float32)
        for classes in class_maps
    ]
    if pair_labels:
        pair_labels = create_report_df(
            spark, pair_labels, "contest int, machine int, lang string, sign int"
        )
        examples_df = _build_training_examples(
            _sample_per_language(valid_df, lang_counts, max_rows)
        ).join(pair_labels, "lang")
        for classifier_idx, pair_idx, svm_weights in zip(
            *_fit_pairwise_svms(examples_df, cost).toArrow().columns
        ):
            weights[classifier_idx.as_py()][
                :, pair_idx.as_py()
            ] = svm_weights.values.to_numpy()
    family_clf, *language_clfs = (
        OneVsOneClassifier(tuple(names), matrix)
        for names, matrix in zip(class_maps, weights)
    )
    return LanguageModel(family_clf, dict(zip(langs_by_family, language_clfs)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability as ``score``, and ``family`` for each row.

    Predictions use the full text and no other columns. Text that is null or has no letters is
    labelled ``und`` with score 0. Rows with null or duplicate IDs are retained.
    """
    prediction = _predict_language(docs.sparkSession, model, sanitized_text(docs))
    return docs.select(document_id(docs), prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``, with all columns."""
    prediction = _predict_language(docs.sparkSession, model, sanitized_text(docs))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def ngram_vector(text: str) -> SparseFeatures:
    """Return the square roots of hashed n-gram relative frequencies as a unit-norm sparse vector.

    Text is lowercased, and each run of separators between words is collapsed to a single space.
    """
    characters = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), np.uint32)
    codes = _letter_codes()[characters]
    is_letter = codes != ord(" ")
    codes = np.compress(is_letter | np.append(True, is_letter[:-1]), codes)
    counts = np.zeros(1 << FEATURE_BITS, np.uint32)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * _NGRAM_HASH_MULTIPLIER
        np.add.at(counts, hashes >> (32 - FEATURE_BITS), np.uint32(1))
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts[indices].sum(), dtype=np.float32)


@cache
def _letter_codes() -> np.ndarray:
    """Return a code point lookup that keeps letters and marks and maps all others to a space."""
    codes = range(sys.maxunicode + 1)
    is_letter_or_mark = np.fromiter(
        (unicodedata.category(chr(code))[0] in "LM" for code in codes), bool
    )
    return np.where(is_letter_or_mark, np.arange(len(codes)), ord(" ")).astype(
        np.uint32
    )


@cache
def _pairs(num_classes: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(num_classes, 1)


def _sample_per_language(
    valid_df: DataFrame, lang_counts: Mapping[str, int], max_rows: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, prefiltering to reduce the shuffle."""
    quota = max(1, max_rows // len(lang_counts))
    rates = [
        (language, 2 * (quota + 10) / count) for language, count in lang_counts.items()
    ]
    rates = create_report_df(valid_df.sparkSession, rates, "lang string, rate double")
    candidates_df = valid_df.join(rates, "lang").filter(
        "draw / pow(2, 64) + 0.5 <= rate"
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = candidates_df.dropDuplicates(["lang", "draw"]).withColumn(
        "number", row_number
    )
    return ranked_df.filter(col("number") <= quota).select("lang", "number", "text")


def _build_training_examples(sample_df: DataFrame) -> DataFrame:
    def extract_features(batch: pa.RecordBatch) -> Columns:
        vectors = []
        for row_number, text in zip(
            batch["number"].to_pylist(), batch["text"].to_pylist()
        ):
            rng = np.random.default_rng(row_number)
            vectors.append(ngram_vector(text))
            for length in EXCERPT_CHARS:
                start = rng.integers(max(1, len(text) - length))
                vectors.append(ngram_vector(text[start : start + length]))
        row_indices, variants = np.divmod(
            np.arange(len(vectors)), 1 + len(EXCERPT_CHARS)
        )
        return {
            "lang": batch["lang"].take(row_indices),
            "number": batch["number"].take(row_indices),
            "variant": variants,
            "indices": [indices.astype(np.int32) for indices, _ in vectors],
            "values": [values for _, values in vectors],
        }

    schema = (
        "lang string, number int, variant int, indices array<int>, values array<float>"
    )
    return map_texts(sample_df, extract_features, schema)


def _fit_pairwise_svms(examples_df: DataFrame, cost: float) -> DataFrame:
    """Fit each pairwise SVM and return its weights, calibrated to log-odds on held-out rows."""

    def fit_pair(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("lang", "number", "variant")]
        )
        arrow_vectors = zip(group["indices"], group["values"])
        vectors = [
            tuple(entries.values.to_numpy() for entries in vector)
            for vector in arrow_vectors
        ]
        signs = group["sign"].to_numpy()
        is_holdout = group["number"].to_numpy() % CALIBRATION_SHARE == 0
        train_vectors = [vectors[row] for row in np.flatnonzero(~is_holdout)]
        weights = fit_svm(train_vectors, signs[~is_holdout], 1 << FEATURE_BITS, cost)
        margins = (signs * [weights[indices] @ values for indices, values in vectors])[
            is_holdout
        ]
        slope, _ = fit_sigmoid(
            np.append(margins, -margins), np.repeat([True, False], len(margins))
        )
        scaled_weights = pa.array([(max(slope, 1) * weights).astype(np.float32)])
        return (
            group.select(["contest", "machine"])
            .slice(0, 1)
            .append_column("weights", scaled_weights)
        )

    schema = "contest int, machine int, weights array<float>"
    return examples_df.groupBy("contest", "machine").applyInArrow(fit_pair, schema)


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    ship_package_to_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "family": pa.string()}
    )

    @arrow_udf("lang_pred string, score double, family string")
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.predict(text.as_py()) for text in texts], result_type
        )

    return predict_batch(text)
