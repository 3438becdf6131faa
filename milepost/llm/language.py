"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams within lowercased words. The distance between a document and a language
is the sum of the rank differences of the document's n-grams (the out-of-place measure). An n-gram missing from the
language profile gets the maximum penalty, the profile size. Only n-gram counts are shuffled, never texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm import corpus
from milepost.llm.kernels import ngrams
from milepost.llm.kernels.arrays import parent_indices, concat_ranges, split_batches
from milepost.llm.kernels.memory import releasing_memory
from milepost.operators.lineage import scratch_table

UNDETERMINED = "und"

_MAX_PROFILE_ROWS = 5_000_000
_COUNT_BATCH_SIZE = 4 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of all ``languages``, indexed by n-gram hash. Entries of ``hashes[i]`` span ``offsets[i]:offsets[i + 1]``."""

    languages: list[str]
    hashes: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_ranks: np.ndarray
    size: int
    longest: int

    def closeness(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score concatenated document profiles against each language as ``1 - distance / maximum distance``."""
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        n_entries = np.where(
            self.hashes[positions] == hashes, np.diff(self.offsets)[positions], 0
        )
        entries = concat_ranges(self.offsets[positions], n_entries)
        rank_diffs = np.abs(
            np.repeat(concat_ranges(0, sizes), n_entries) - self.entry_ranks[entries]
        )
        flat_indices = (
            np.repeat(parent_indices(sizes), n_entries) * len(self.languages)
            + self.entry_languages[entries]
        )
        raw_scores = np.bincount(
            flat_indices,
            np.maximum(self.size - rank_diffs, 0),
            len(sizes) * len(self.languages),
        )
        return (
            raw_scores.reshape(len(sizes), -1)
            / (self.size * np.maximum(sizes, 1))[:, None]
        )


def _padded_text() -> Column:
    return F.concat(F.lit(" "), corpus.sanitized_text(), F.lit(" ")).alias("text")


def fit_profiles(
    labelled_docs: DataFrame, profile_size: int = 1000, max_n: int = 5
) -> LanguageProfiles:
    """Fit a profile for each ``lang``: its ``profile_size`` most frequent n-grams of up to ``max_n`` characters.

    Rows with a null label, the label ``und`` or no letters are ignored. Duplicate rows are counted each time.
    """

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = ngrams.letter_table()
        for batch in split_batches(batches, _COUNT_BATCH_SIZE):
            labels = batch["lang"].dictionary_encode()
            keys, counts = ngrams.count_ngrams(
                batch["text"], labels.indices.to_numpy(), letters, max_n
            )
            hashes = keys.astype(np.uint32).astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(keys >> 32),
                    "hash": hashes,
                    "count": counts,
                }
            )

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "hash")
    )
    ranked = (
        labelled_docs.select(F.col("lang").cast("string"), _padded_text())
        .filter(F.col("lang") != UNDETERMINED)
        .mapInArrow(count_partition, "lang string, hash bigint, count bigint")
        .groupBy("lang", "hash")
        .agg(F.sum("count").alias("count"))
        .select("lang", "hash", rank.alias("rank"))
        .filter(F.col("rank") <= profile_size)
    )
    with corpus.in_steps(labelled_docs.sparkSession):
        ranked = scratch_table(ranked)
        if ranked.count() > _MAX_PROFILE_ROWS:
            raise ValueError("lang has too many values to be a language label")
        entries = ranked.toArrow().sort_by("hash")
    languages, entry_languages = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    hashes, first_indices = np.unique(
        entries["hash"].to_numpy().astype(np.uint32), return_index=True
    )
    offsets = np.append(first_indices, len(entries))
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), hashes, offsets, entry_languages, ranks, profile_size, max_n
    )


def _classify(
    df: DataFrame, profiles: LanguageProfiles, doc_profile_size: int
) -> DataFrame:
    """Replace the padded ``text`` column with ``lang_pred``, ``score`` and ``n_ngrams``."""
    broadcast_profiles = corpus.broadcast_model(df.sparkSession, profiles)

    @releasing_memory
    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_profiles.value
        letters = ngrams.letter_table()
        labels = pa.array([*model.languages, UNDETERMINED])
        for batch in split_batches(batches, ngrams.SLICE_BYTES, ngrams.SLICE_ROWS):
            ngram_counts = ngrams.count_ngrams(
                batch["text"], np.arange(len(batch)), letters, model.longest
            )
            hashes, sizes = ngrams.top_k_ngrams(
                *ngram_counts, len(batch), doc_profile_size
            )
            scores = (
                model.closeness(hashes, sizes)
                if model.languages
                else np.zeros((len(batch), 1))
            )
            label_indices = np.where(
                sizes > 0, scores.argmax(axis=1), len(model.languages)
            )
            predictions = {
                "lang_pred": labels.take(label_indices),
                "score": scores.max(axis=1),
                "n_ngrams": sizes,
            }
            yield pa.record_batch({batch.column_names[0]: batch[0], **predictions})

    schema = (
        df.drop("text")
        .schema.add("lang_pred", "string")
        .add("score", "double")
        .add("n_ngrams", "long")
    )
    return df.mapInArrow(classify_partition, schema)


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Predict each document's language from the ``doc_profile_size`` most frequent n-grams of its full text.

    Returns one row per input row: ``doc_id``, the closest language as ``lang_pred`` (ties go to the name that sorts
    first), its ``score`` from 0 (no overlap) to 1 (identical ranking), and the ``n_ngrams`` compared. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if the profiles are empty. Predictions depend only
    on the text; null and duplicate ids pass through.
    """
    return _classify(
        docs.select(F.col("doc_id").cast("bigint"), _padded_text()),
        profiles,
        doc_profile_size,
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    languages: list[str] | None = None,
    doc_profile_size: int = 300,
) -> DataFrame:
    """Drop rows with no letters, a score below ``min_score``, or a predicted language outside ``languages`` (if given).

    Empty profiles cannot score a text, so in that case only rows without letters are dropped.
    """
    is_rejected = F.col("n_ngrams") == 0
    if profiles.languages:
        is_rejected |= (F.col("score") < min_score) | ~F.col("lang_pred").isin(
            languages or profiles.languages
        )
    classified = _classify(
        docs.select(corpus.row_key().alias("key"), _padded_text()),
        profiles,
        doc_profile_size,
    )
    return corpus.exclude_by_keys(
        docs, corpus.row_key(), classified.filter(is_rejected).select("key")
    )
