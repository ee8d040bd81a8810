"""Toxicity by searching each text for its maximum-scoring segments.

A word scores the log-odds of toxic against clean text, less a small cost, so ordinary text drifts
down and a toxic passage stands out however long the document around it is. The odds have Dirichlet
priors: a stem's is the share of toxic documents, and a word's is the estimate for its stem, which
also stands in for unseen words. A linear scan finds all maximal segments. An extreme-value law,
fitted to clean texts, says which of them are significant and sums them up as one piece of evidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    explode,
    xxhash64,
)

from lapstrata.frames import Scratch
from lapstrata.llm.arrays import flatten_bytes, first_occurrence_mask, parent_indices
from lapstrata.llm.documents import document_id, sanitized_text
from lapstrata.llm.hashing import NOT_ALPHANUMERIC, WordBatch, range_hashes
from lapstrata.llm.linear import fit_sigmoid, sigmoid
from lapstrata.llm.segments import (
    SegmentNullDistribution,
    Segment,
    find_maximal_segments,
)
from lapstrata.llm.tasks import Columns, map_texts, workspace

STEM_BYTES = 5
# How many documents a prior is worth.
PRIOR_WEIGHT = 10.0
WORD_PENALTY = 0.3
# A term is in the lexicon if its toxic count is so many standard errors off the expected one.
MIN_DEVIATION = 3.0
# A toxic term stays if its odds are, on average, this share of the strongest word's in its texts.
MIN_ATTRIBUTION = 0.08
# Texts are taken for copies of one another if their lowest hash of so many words is the same.
MINHASH_SHINGLE_WORDS = 5
# The extreme-value law is fitted to one peak for this many clean documents.
DOCUMENTS_PER_PEAK = 10
# A passage is significant if a clean text of the same length is expected to have fewer like it.
MAX_E_VALUE = 0.05
MAX_BROADCAST_LABELS = 1_000_000

_PASSAGES_TYPE = (
    "array<struct<start: bigint, end: bigint, score: double, e_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """In how many toxic and clean documents some hashed words and stems were seen."""

    terms: pd.Index
    counts: np.ndarray
    toxic_share: float

    def log_odds(
        self, words: WordBatch, own_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """How far each word shifts the log-odds. A training text leaves out its own counts."""
        share = np.full(len(words.hashes), self.toxic_share)
        for hashes in _hash_terms(words):
            entries = self.terms.get_indexer(hashes)
            known = np.flatnonzero(entries >= 0)
            toxic, clean = self.counts[entries[known]].T
            if own_labels is not None:
                own = own_labels[words.text_of(known)]
                toxic, clean = toxic - own, clean - (1 - own)
            estimate = (toxic + PRIOR_WEIGHT * share[known]) / (
                toxic + clean + PRIOR_WEIGHT
            )
            telling = (
                _squared_z_score(toxic, clean, self.toxic_share) >= MIN_DEVIATION**2
            )
            share[known[telling]] = estimate[telling]
        return np.log(share / (1 - share) / (self.toxic_share / (1 - self.toxic_share)))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: SegmentNullDistribution
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    max_terms: int = 1 << 20,
) -> ToxicityModel:
    """Learn from the documents of at most ``max_rows`` labels, which have ``doc_id`` and ``toxic``.

    The lexicon keeps the ``max_terms`` most telling terms. Labels other than 0 and 1 and null ids
    are ignored, copies of a text count once, and of conflicting labels 1 wins. Without labels of
    both kinds no passage is found, and every text gets the smoothed share of toxic labels.
    """
    usable = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .dropna()
    )
    drawn = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = drawn.orderBy(xxhash64("doc_id")).limit(max_rows)
    drawn = broadcast(drawn) if max_rows <= MAX_BROADCAST_LABELS else drawn
    texts = docs.select(document_id(docs), sanitized_text(docs)).join(drawn, "doc_id")
    with workspace(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.keep(
            texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        lexicon = _drop_spurious_terms(
            _build_lexicon(examples, max_terms, scratch), examples
        )
        return _calibrate_model(lexicon, examples, scratch)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each row: ``doc_id``, the chance that it is toxic as ``score``, and its ``passages``.

    Those are all significant segments, with ``start`` and exclusive ``end`` in bytes of UTF-8.
    Only the text counts, all of it. A null or empty text has no passage and the lowest score. Each
    row is reported, whether its id is null or repeated. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> Columns:
        model = shared.value
        words = WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
        places = zip(words.bounds, words.counts, flatten_bytes(batch["text"])[1])
        evidence, passages = [], []
        found = _iter_text_segments(words, model.lexicon.log_odds(words))
        for segments, (first, count, origin) in zip(found, places):
            evidence.append(
                model.chance.evidence([each.score for each in segments], count)
            )
            passages.append([])
            for start, end, points in segments:
                if (surprise := model.chance.surprise(points, count)) >= -math.log(
                    MAX_E_VALUE
                ):
                    span = np.array(
                        [words.starts[first + start], words.ends[first + end - 1]]
                    )
                    passages[-1].append((*(span - origin), points, math.exp(-surprise)))
        scores = sigmoid(model.slope * np.log1p(evidence) + model.intercept)
        return {"doc_id": batch["doc_id"], "score": scores, "passages": passages}

    texts = docs.select(document_id(docs), sanitized_text(docs))
    return map_texts(
        texts, score, f"doc_id bigint, score double, passages {_PASSAGES_TYPE}"
    )


def _iter_text_segments(
    words: WordBatch, log_odds: np.ndarray
) -> Iterator[list[Segment]]:
    """The maximal segments of each text."""
    scores = log_odds - WORD_PENALTY
    return (
        find_maximal_segments(scores[first:end])
        for first, end in pairwise(words.bounds)
    )


def _hash_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word's stem, and of the word."""
    stem_ends = np.minimum(words.ends, words.starts + STEM_BYTES)
    stems = range_hashes(words.data, words.starts, stem_ends, variant=1)
    return stems.view(np.int64), words.hashes.view(np.int64)


def _squared_z_score(toxic, clean, toxic_share: float):
    """The squared z-score of toxic counts, for arrays and for columns alike."""
    seen = toxic + clean
    return (toxic - seen * toxic_share) ** 2 / (
        (seen + 1) * toxic_share * (1 - toxic_share)
    )


def _build_lexicon(examples: DataFrame, max_terms: int, scratch: Scratch) -> Lexicon:
    def count(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
        numbers, terms = pd.factorize(np.concatenate(_hash_terms(words)))
        sightings = np.sort(
            numbers * len(batch) + np.tile(parent_indices(words.bounds), 2)
        )
        numbers, texts = np.divmod(
            sightings[first_occurrence_mask(sightings)], len(batch)
        )
        cells = 2 * numbers + batch["toxic"].to_numpy()[texts]
        clean, toxic = np.bincount(cells, minlength=2 * len(terms)).reshape(-1, 2).T
        return {"term": terms, "toxic": toxic, "clean": clean}

    partial = map_texts(
        examples, count, "term bigint, toxic bigint, clean bigint", 4 << 20
    )
    counts, totals = scratch.keep_counted(
        partial.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        ),
        share="(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(toxic + clean), 0) + 2)",
    )
    deviation = _squared_z_score(col("toxic"), col("clean"), totals["share"])
    telling = counts.where(deviation >= MIN_DEVIATION**2).orderBy(
        deviation.desc(), "term"
    )
    terms, toxic, clean = (
        kept.to_numpy() for kept in telling.limit(max_terms).toArrow().columns
    )
    return Lexicon(pd.Index(terms), np.column_stack([toxic, clean]), totals["share"])


def _drop_spurious_terms(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Drop the terms that look toxic only by the company they keep.

    A word's blame is its odds against those of the strongest word in its text, however many toxic
    words that has. The words of a much copied text have high counts, but get next to no blame
    beside those that make it toxic. Neither does a rare insult beside common ones, so a term also
    stays if significantly more toxic than clean texts have it, with toxic copies counted once.
    """
    shared = examples.sparkSession.sparkContext.broadcast(lexicon)

    def blame(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
        odds = np.expm1(shared.value.log_odds(words, batch["toxic"].to_numpy()))
        suspects = np.flatnonzero(odds > 0)
        texts = words.text_of(suspects)
        strongest = np.zeros(len(batch))
        np.maximum.at(strongest, texts, odds[suspects])
        terms = np.concatenate([hashes[suspects] for hashes in _hash_terms(words)])
        return {
            "entry": shared.value.terms.get_indexer(terms),
            "blame": np.tile(odds[suspects] / strongest[texts], 2),
            "family": np.tile(_minhash_texts(words)[texts], 2),
        }

    columns = "entry bigint, blame double, family bigint"
    blamed = map_texts(examples.where("toxic = 1"), blame, columns).where("entry >= 0")
    totals = (
        blamed.groupBy("entry").agg(F.sum("blame"), count_distinct("family")).toArrow()
    )
    entries, blames, families = (column.to_numpy() for column in totals.columns)
    toxic, clean = lexicon.counts.T
    kept = toxic < lexicon.toxic_share * (toxic + clean)
    kept[entries] |= blames >= MIN_ATTRIBUTION * toxic[entries]
    uneven = _squared_z_score(families, clean[entries], 0.5) >= MIN_DEVIATION**2
    kept[entries] |= uneven & (families > clean[entries])
    return Lexicon(lexicon.terms[kept], lexicon.counts[kept], lexicon.toxic_share)


def _minhash_texts(words: WordBatch) -> np.ndarray:
    """Each text's lowest hash of a run of words, which most of its near copies have too."""
    starts, bounds = words.run_starts(MINHASH_SHINGLE_WORDS)
    hashes = words.run_hashes(MINHASH_SHINGLE_WORDS)[starts]
    lowest = np.full(len(words.counts), np.iinfo(hashes.dtype).max, hashes.dtype)
    np.minimum.at(lowest, parent_indices(bounds), hashes)
    return lowest.view(np.int64)


def _calibrate_model(
    lexicon: Lexicon, examples: DataFrame, scratch: Scratch
) -> ToxicityModel:
    """Fit the extreme-value law and the final sigmoid to leave-one-out scores of the examples."""
    shared = examples.sparkSession.sparkContext.broadcast(lexicon)

    def scan(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
        found = _iter_text_segments(
            words, shared.value.log_odds(words, batch["toxic"].to_numpy())
        )
        scores = [[segment.score for segment in segments] for segments in found]
        return {"toxic": batch["toxic"], "words": words.counts, "scores": scores}

    scanned, clean = scratch.keep_counted(
        map_texts(examples, scan, "toxic int, words bigint, scores array<double>"),
        documents="count_if(toxic = 0)",
        words="coalesce(sum(if(toxic = 0, words, 0)), 0)",
    )
    peaks = scanned.where("toxic = 0").select(explode("scores").alias("score"))
    histogram = (
        peaks.groupBy(F.round("score", 2).alias("score"))
        .count()
        .toArrow()
        .sort_by("score")
    )
    scores, counts = (column.to_numpy() for column in histogram.columns)
    wanted = clean["documents"] // DOCUMENTS_PER_PEAK
    chance = SegmentNullDistribution.fitted(scores, counts, clean["words"], wanted)

    @arrow_udf("double")
    def evidence(scores: pa.Array, words: pa.Array) -> pa.Array:
        return pa.array(
            map(chance.evidence, scores.to_pylist(), words.to_pylist()), pa.float64()
        )

    weighed = scanned.select(
        evidence("scores", "words").alias("evidence"), "toxic"
    ).toArrow()
    weighed = weighed.sort_by([("evidence", "ascending"), ("toxic", "ascending")])
    strengths, labels = (column.to_numpy() for column in weighed.columns)
    slope, intercept = fit_sigmoid(np.log1p(strengths), labels == 1)
    if slope < 0:
        slope, intercept = fit_sigmoid(np.zeros(len(labels)), labels == 1)
    return ToxicityModel(lexicon, chance, slope, intercept)
