"""Compression-based toxicity scoring: toxic text compresses better with a dictionary trained on toxic text.

One zstandard dictionary is trained per class. Each window of a text is compressed with both, and the features
count the windows where the toxic dictionary does better by given margins. Logistic regression on
out-of-fold documents calibrates those counts so that the decision threshold is 0.5.

Toxic documents consist mostly of non-toxic text. The zstandard dictionary trainer selects frequent content
and would give both classes the same dictionary, so the toxic one is built from discriminative words instead. For
the same reason each window is a single word: in longer windows, chance matches outweigh the few bytes saved on an insult.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    length,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from kinfold.functions.arrays import matrix, values
from kinfold.llm.frames import select_id_and_text
from kinfold.llm.tasks import LARGE_CHUNK_BYTES, with_text_columns
from kinfold.llm.words import (
    Words,
    counts_to_offsets,
    counts_to_run_ids,
    from_utf8_buffers,
    to_utf8_buffers,
)
from kinfold.runtime import run_concurrently, scratch_table, scratch_table_with_metrics

FOLDS = 4
TOXIC_WORDS = 4096
ORDINARY_WORDS = 8192
MAX_WORD_LENGTH = 64
# To enter the toxic dictionary, a word must be over MIN_ODDS times as likely in toxic documents and have a
# log-likelihood ratio of at least MIN_EVIDENCE. Below STRONG_EVIDENCE it is only marked as suspected.
MIN_ODDS = 12
MIN_EVIDENCE = 3
STRONG_EVIDENCE = 6
# Margin thresholds, as fractions of the combined compressed size, and the span in words for counting a burst of hits.
MARGINS = (0.3, 0.5, 0.7)
BURST_WORDS = 200

# Delimiters make a whole word cost one match and a partial word two. Padding stops zstandard storing a window uncompressed.
_OPEN = b"\x01\x02\x03"
_CLOSE = b"\x04\x05\x06"
_FILLER = bytes(32)
# No match can start in the last eight bytes of a dictionary.
_UNINDEXED = b"\x07" * 8
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of_words(
        cls, toxic: Iterable[str], suspected: Iterable[str], ordinary: Iterable[str]
    ) -> Dictionaries:
        """Build the dictionaries from word lists. Words listed last are the cheapest to reference.

        Suspected words have no closing delimiter, so they yield a smaller margin that calibration weights separately.
        """

        def encode_delimited(words: Iterable[str]) -> bytes:
            return (
                b"".join(_OPEN + word.encode() + _CLOSE for word in (*words, ""))
                + _UNINDEXED
            )

        return cls(
            b"".join(_OPEN + word.encode() for word in suspected)
            + encode_delimited(toxic),
            encode_delimited(ordinary),
        )

    def margins(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the toxic dictionary's relative size saving per window, from -1 to 1, excluding fixed overhead."""
        framed = [_OPEN + window + _CLOSE + _FILLER for window in (b"", *windows)]
        sizes = (
            np.fromiter(map(len, map(compressor.compress, framed)), np.int64)
            for compressor in self._compressors
        )
        toxic_sizes, ordinary_sizes = (
            np.maximum(size[1:] - size[0] - 1, 0) for size in sizes
        )
        return (ordinary_sizes - toxic_sizes) / (ordinary_sizes + toxic_sizes + 1)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return log-scaled features per text: word count and, for each margin, hit count, hit rate and largest burst."""
        words = _normalize_words(texts)
        encoded = pc.dictionary_encode(words.strings())
        margins = self.margins(encoded.dictionary.cast(pa.large_binary()).to_pylist())[
            encoded.indices.to_numpy()
        ]
        columns = [np.log1p(words.counts)]
        for min_margin in MARGINS:
            hits = np.flatnonzero(margins >= min_margin)
            text_indices = np.searchsorted(words.bounds, hits, side="right") - 1
            hit_counts = np.bincount(text_indices, minlength=len(texts))
            max_bursts = np.zeros(len(texts))
            burst_sizes = np.searchsorted(
                hits, np.minimum(hits + BURST_WORDS, words.bounds[text_indices + 1])
            ) - np.arange(len(hits))
            np.maximum.at(max_bursts, text_indices, burst_sizes)
            columns += [
                np.log1p(hit_counts),
                np.log1p(BURST_WORDS * hit_counts / (words.counts + 20)),
                np.log1p(max_bursts),
            ]
        return np.column_stack(columns)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=20,
            hash_log=18,
            chain_log=18,
            search_log=6,
            min_match=6,
        )
        compressors = []
        for content in (self.toxic, self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return compressors

    def __reduce__(self) -> tuple:
        return Dictionaries, (self.toxic, self.ordinary)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the logistic regression ``weights`` for their features, with the intercept last."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, *, max_per_class: int = 15_000
    ) -> ToxicityModel:
        """Train on documents labelled 0 or 1 in ``labels`` ``(doc_id, toxic)``, at most ``max_per_class`` of each.

        Documents are sampled by a hash of their id. Other label values are ignored, and conflicting labels resolve to 1.
        With no toxic examples, the model predicts every document as non-toxic.
        """
        valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
        deduplicated_labels = valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
        class_counts = dict(deduplicated_labels.groupBy("toxic").count().collect())
        toxic_df, ordinary_df = (
            deduplicated_labels.filter(condition)
            .orderBy(xxhash64("doc_id"))
            .limit(max_per_class)
            for condition in ("toxic", "NOT toxic")
        )
        fold = pmod(xxhash64("text"), lit(FOLDS)).alias("fold")
        labelled_df = (
            select_id_and_text(docs)
            .join(broadcast(toxic_df.union(ordinary_df)), "doc_id")
            .select("text", "toxic", fold)
        )
        sample_df, metrics = scratch_table_with_metrics(
            labelled_df, share=(count_if("toxic") + 0.5) / (F.count("*") + 1)
        )

        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            sample_df, metrics["share"]
        )
        features_df = with_text_columns(
            sample_df,
            lambda texts, fold: {
                "vec": _out_of_fold_features(
                    texts, fold.to_numpy(), fold_dictionaries
                ).tolist()
            },
            "vec array<double>",
            chunk_bytes=LARGE_CHUNK_BYTES,
            fold=col("fold"),
        )
        rows = features_df.select("toxic", "vec").toArrow()
        features = matrix(rows).reshape(len(rows), 1 + 3 * len(MARGINS))
        weights = _fit_logistic_regression(features, values(rows, "toxic"))
        # Correct the intercept for sampling the two classes at different rates.
        weights[-1] += np.log(
            max(class_counts.get(True, 0), max_per_class)
            / max(class_counts.get(False, 0), max_per_class)
        )
        return cls(final_dictionaries, tuple(weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if the score is at least 0.5.

        The score depends only on the text. Null texts and texts with no words score 0.
        """
        scored_df = with_text_columns(
            docs,
            lambda texts: {"score": self.probabilities(texts)},
            "score double",
            chunk_bytes=LARGE_CHUNK_BYTES,
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity probabilities for a batch of non-null texts."""
        features = self.dictionaries.features(texts)
        return np.where(
            features[:, 0] > 0,
            _sigmoid(features @ self.weights[:-1] + self.weights[-1]),
            0.0,
        )


def _train_dictionaries(
    sample_df: DataFrame, toxic_fraction: float
) -> list[Dictionaries]:
    """Train one pair of dictionaries per held-out fold, followed by a pair on the full sample."""
    tokenized_df = with_text_columns(sample_df, _distinct_words, "words array<string>")
    fold_counts = (
        struct(
            count_if(col("toxic") & (col("fold") != held_out_fold)).alias("toxic"),
            count_if(~col("toxic") & (col("fold") != held_out_fold)).alias("ordinary"),
        )
        for held_out_fold in range(FOLDS + 1)
    )
    by_word = tokenized_df.select(
        "toxic", "fold", explode("words").alias("word")
    ).groupBy("word")
    repeated_words_df = by_word.agg(
        array(*fold_counts).alias("counts"), F.count("*").alias("total")
    ).filter("total > 1")
    doc_frequencies_df = scratch_table(
        repeated_words_df.filter(length("word") <= MAX_WORD_LENGTH)
    )

    toxic_count = col("toxic")
    ordinary_count = col("ordinary")
    log_likelihood_ratio = sum(
        when(
            count > 0, count * log(count / (toxic_count + ordinary_count) / prior)
        ).otherwise(0)
        for count, prior in (
            (toxic_count, toxic_fraction),
            (ordinary_count, 1 - toxic_fraction),
        )
    )
    is_toxic = (
        toxic_count * (1 - toxic_fraction) > MIN_ODDS * ordinary_count * toxic_fraction
    ) & (log_likelihood_ratio >= MIN_EVIDENCE)

    def select_top_words(
        held_out_fold: int, condition: Column, score: Column, limit: int
    ) -> dict[str, float]:
        words_df = (
            doc_frequencies_df.select("word", col("counts")[held_out_fold].alias("n"))
            .select("word", "n.*")
            .filter(condition)
        )
        return dict(
            words_df.orderBy(score.desc(), "word")
            .select("word", score)
            .take(limit)[::-1]
        )

    def train(held_out_fold: int) -> Dictionaries:
        toxic_scores = select_top_words(
            held_out_fold, is_toxic, log_likelihood_ratio, TOXIC_WORDS
        )
        return Dictionaries.of_words(
            toxic=(
                word for word, score in toxic_scores.items() if score >= STRONG_EVIDENCE
            ),
            suspected=(
                word for word, score in toxic_scores.items() if score < STRONG_EVIDENCE
            ),
            ordinary=select_top_words(
                held_out_fold,
                ~is_toxic & (ordinary_count > 1),
                ordinary_count,
                ORDINARY_WORDS,
            ),
        )

    return run_concurrently(
        sample_df.sparkSession,
        *(partial(train, held_out_fold) for held_out_fold in range(FOLDS + 1)),
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Lowercase the texts, replace ASCII punctuation with spaces and tokenize."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    return Words(from_utf8_buffers(_PUNCTUATION_TO_SPACE[data], offsets))


def _distinct_words(texts: pa.Array) -> dict:
    words = _normalize_words(texts)
    encoded = pc.dictionary_encode(words.strings())
    text_word_keys, _ = np.unique(
        counts_to_run_ids(words.counts) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    offsets = counts_to_offsets(np.bincount(text_word_keys >> 32, minlength=len(texts)))
    return {
        "words": pa.ListArray.from_arrays(
            offsets,
            encoded.dictionary.take(text_word_keys & 0xFFFFFFFF).cast(pa.utf8()),
        )
    }


def _out_of_fold_features(
    texts: pa.Array, folds: np.ndarray, fold_dictionaries: Sequence[Dictionaries]
) -> np.ndarray:
    features = np.empty((len(texts), 1 + 3 * len(MARGINS)))
    for fold, dictionaries in enumerate(fold_dictionaries):
        features[folds == fold] = dictionaries.features(texts.filter(folds == fold))
    return features


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method. A synthetic empty, non-toxic example handles empty input."""
    inputs = np.column_stack(
        [np.vstack([features, np.zeros(features.shape[1])]), np.ones(len(features) + 1)]
    )
    targets = np.append(is_toxic, False)
    l2_penalty = np.append(np.full(features.shape[1], 0.5), 0.01)
    weights = np.zeros(len(l2_penalty))
    for _ in range(50):
        probabilities = _sigmoid(inputs @ weights)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.diag(
            l2_penalty
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + l2_penalty * weights
        )
        weights -= step / max(1, np.abs(step).max())
    return weights.round(9)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
