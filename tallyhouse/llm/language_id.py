"""Language identification using unigram models over a fixed subword vocabulary, marginalised over segmentations.

Piece probabilities are learned per language by expectation-maximisation (EM). The likelihood of a text is the sum
over all its segmentations. Pieces never span whitespace, so that sum factorises over the lower-cased words, and the
forward algorithm runs once per distinct word in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count_distinct,
    floor,
    isnotnull,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import EncodedTexts, bounded_batches, run_sums, split_words
from tallyhouse.llm.lattice import Lattice, Vocabulary
from tallyhouse.llm.pieces import SPACE_MARKER, read_model, get_text_pieces
from tallyhouse.llm.steps import store
from tallyhouse.llm.text import text_or_empty

UNDETERMINED = "und"
# Bounds the model size: it has one parameter per piece and language, and is shipped to every task.
MAX_LANGUAGES = 512
BATCH_BYTES = 12 << 20
SMOOTHING_COUNT = 0.01
# Approximate upper bound on the fraction by which a sample falls short of the requested size.
BIN_WIDTH = 0.02

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Unigram language classifier. `log_probabilities` has shape (pieces, languages), with languages sorted."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the full text's most likely language, `lang_pred`, and its posterior probability, `score`.

        Uses a uniform prior and breaks ties in favour of the first language. Returns `und` and 0 for texts that are
        null or contain no letters, and for all texts if the model has no languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @arrow_udf("lang_pred string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in bounded_batches(
                (pa.record_batch({"text": texts}) for texts in batches), BATCH_BYTES
            ):
                yield self._identify(_split_prefixed_words(batch["text"]))

        return identify_language(when(text.rlike(_LETTER_PATTERN), text).otherwise(""))

    def _identify(self, texts: EncodedTexts) -> pa.StructArray:
        word_scores = np.empty((len(self.languages), len(texts.words)), np.float32)
        for word_slice, lattice in Lattice.over(
            self.vocabulary, texts.words, len(self.languages)
        ):
            log_likelihoods = lattice.log_likelihoods(self.log_probabilities).T
            word_scores[:, word_slice] = log_likelihoods - log_likelihoods.max(axis=0)
        text_scores = np.array(
            [
                run_sums(row.astype(np.float64)[texts.codes], texts.lengths)
                for row in word_scores
            ]
        )
        best_indices = np.where(
            texts.lengths > 0, text_scores.argmax(axis=0), len(self.languages)
        )
        posteriors = (texts.lengths > 0) / np.exp(
            text_scores - text_scores.max(axis=0)
        ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(posteriors)], ["lang_pred", "score"]
        )

    def refit(self, word_counts: DataFrame) -> LanguageIdentifier:
        """Run one EM iteration over a DataFrame of `lang`, space-prefixed `word` and `count`."""

        def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros_like(self.log_probabilities)
            for language, rows in (
                group for batch in batches for group in _split_by_language(batch)
            ):
                col = self.languages.index(language)
                counts = rows["count"].to_numpy()
                for chunk, lattice in Lattice.over(self.vocabulary, rows["word"]):
                    expected[:, col] += lattice.expected_counts(
                        self.log_probabilities[:, col].copy(), counts[chunk]
                    )
            indices = np.flatnonzero(expected)
            # Sum as fixed-point integers (millionths) so the result is independent of task completion order.
            yield pa.record_batch(
                {
                    "cell": indices,
                    "uses": np.rint(expected.flat[indices] * 1e6).astype(np.int64),
                }
            )

        totals = (
            word_counts.mapInArrow(e_step, "cell bigint, uses bigint")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        counts = np.full_like(self.log_probabilities, SMOOTHING_COUNT)
        counts.flat[totals[0].to_numpy()] += totals[1].to_numpy() / 1e6
        return replace(self, log_probabilities=np.log(self._probabilities(counts)))

    def _probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Normalise counts, pooling digits and ASCII punctuation across languages so markup and noise are neutral."""
        is_neutral = np.array(
            [
                piece.isascii() and not piece.islower()
                for piece in self.vocabulary.pieces
            ]
        )[:, None]
        shared_probs = is_neutral * counts.sum(axis=1, keepdims=True) / counts.sum()
        language_counts = ~is_neutral * counts
        return shared_probs + language_counts / language_counts.sum(axis=0) * (
            1 - shared_probs.sum()
        )


def train_language_identifier(
    labelled: DataFrame,
    model_path: str | None = None,
    texts_per_language: int = 1000,
    steps: int = 3,
) -> LanguageIdentifier:
    """Train on `text` and `lang` for `steps` EM iterations, using the vocabulary of a SentencePiece model.

    Each language is fitted on at most `texts_per_language` distinct, untruncated texts, sampled by lowest hash. Rows
    with a null `lang` or no letters are skipped, texts are deduplicated, and other columns are ignored.
    Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels.
    """
    pieces = get_text_pieces(SentencePieceProcessor(model_proto=read_model(model_path)))
    vocabulary = Vocabulary(
        piece.replace(SPACE_MARKER, " ") for piece in pieces if piece == piece.lower()
    )
    partial_counts = _sample_per_language(labelled, texts_per_language).mapInArrow(
        _count_words, "lang string, word string, count bigint"
    )
    word_counts = store(
        partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count")),
        "language-words",
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    uniform_log_probs = np.full(
        (len(vocabulary), len(languages)), -np.log(len(vocabulary))
    )
    identifier = LanguageIdentifier(vocabulary, languages, uniform_log_probs)
    for _ in range(steps if languages else 0):
        identifier = identifier.refit(word_counts)
    return identifier


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row, based only on its text; see `predict`."""
    return documents.select(
        "doc_id", identifier.predict(text_or_empty()).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose predicted language has a probability above `min_score`; `und` always scores 0."""
    return documents.where(identifier.predict(text_or_empty())["score"] > min_score)


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample texts by lowest hash. A log-scale histogram gives the cutoff from only a few hundred rows per language."""
    texts = labelled.select(F.col("lang").cast("string"), text_or_empty())
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    texts = texts.where(isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    texts = texts.withColumns(
        {"hash": text_hash, "bin": floor(log1p(text_hash) / BIN_WIDTH)}
    )
    running_count = F.sum(count_distinct("hash")).over(
        Window.partitionBy("lang").orderBy("bin")
    )
    last_bin = coalesce(
        F.max(when(F.col("so_far") <= texts_per_language, F.col("bin"))), F.min("bin")
    )
    limits = (
        texts.groupBy("lang", "bin")
        .agg(running_count.alias("so_far"))
        .groupBy("lang")
        .agg(last_bin.alias("last_bin"))
    )
    return (
        texts.join(store(limits, "sample-limits"), "lang")
        .where("bin <= last_bin")
        .select("lang", "text")
        .distinct()
    )


def _split_prefixed_words(texts: pa.Array) -> EncodedTexts:
    """Split texts into lower-cased words, each prefixed with a space as the vocabulary's word boundary marker."""
    encoded = split_words(pc.utf8_lower(texts.cast(pa.string())))
    return encoded._replace(words=pc.binary_join_element_wise(" ", encoded.words, ""))


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    return (
        (language.as_py(), batch.filter(pc.equal(batch["lang"], language)))
        for language in batch["lang"].unique()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in (
        group
        for batch in bounded_batches(batches, BATCH_BYTES)
        for group in _split_by_language(batch)
    ):
        words, codes, _ = _split_prefixed_words(rows["text"])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(words)),
                "word": words,
                "count": np.bincount(codes),
            }
        )
