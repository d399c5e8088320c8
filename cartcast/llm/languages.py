"""Language identification with a bit-sliced Bloom filter of byte 4-grams.

Each slot of the filter holds one bit per language, so one lookup returns the mask of all languages that contain an
n-gram. A text's hits are counted per language bit. Denser slices produce more false positives, so each count is
corrected for its language's false positive rate before the highest is selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.hashing import iter_text_bytes, sliding_int_view, split_batches
from cartcast.llm.rows import stash_columns, restore_columns
from cartcast.session import checkpoint

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# Minimum fraction of a text's n-grams that must match a known language. Set low to allow mixed-language texts.
MIN_SCORE = 0.25

# A filter has 2^21 slots and at most 256 languages, for a maximum size of 64 MB.
SLOT_BITS, MOST_LANGUAGES = 21, 256

# An n-gram is added to a language if its frequency there is at least one in a million, which bounds the fill ratio,
# and at least a quarter of its highest frequency in any language, which filters out quotations and label noise.
_LEAST_RATE, _LEAST_RELATIVE_RATE = 1e-6, 0.25

# One odd multiplier per hash function. Each is below 2^31 so that its product with an n-gram fits a Spark bigint.
_HASH_MULTIPLIERS = (0x61C88647, 0x2545F491, 0x4F6CDD1D)

# ASCII characters other than letters separate words.
_SEPARATORS_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, np.newaxis], axis=1, bitorder="little"
).astype(float)
_NGRAMS_PER_STEP = 2**20
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter in which ``masks[i, slot]`` holds the bits of languages ``8 * i`` to ``8 * i + 7``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, slot_bits: int = SLOT_BITS) -> Self:
        """Fit on all rows that have a ``lang`` and a letter in their ``text``. Duplicate rows are each counted."""
        labelled = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        )
        labelled = labelled.filter(
            (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER_PATTERN)
        )
        counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram bigint, n bigint"
        )
        counts = checkpoint(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = dict(
            sorted(counts.groupBy("lang").sum("n").limit(MOST_LANGUAGES + 1).collect())
        )
        if len(totals) > MOST_LANGUAGES:
            raise ValueError(f"A filter holds at most {MOST_LANGUAGES} languages")

        slices = np.zeros((len(totals), 2**slot_bits // 64), "<i8")
        if totals:
            words = _build_bitset_words(counts, totals, slot_bits).toArrow()
            slices[np.asarray(words["language"]), np.asarray(words["word"])] = (
                np.asarray(words["bits"])
            )
        masks = np.zeros(((len(totals) + 7) // 8, 2**slot_bits), np.uint8)
        for lang_index, bits in enumerate(slices):
            masks[lang_index // 8] |= (
                np.unpackbits(bits.view(np.uint8), bitorder="little") << lang_index % 8
            )
        fill_ratios = (
            np.bitwise_count(slices.view(np.uint64)).sum(axis=1) / 2**slot_bits
        )
        return cls(tuple(totals), masks, fill_ratios ** len(_HASH_MULTIPLIERS))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams that belong to that language.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the filter has no languages.
        Ties go to the first language in code point order. Only ``text`` is read, and rows are scored independently.
        """
        prediction = F.col("verdict")
        return restore_columns(
            self._judged(docs),
            docs,
            lang_pred=prediction["lang_pred"],
            score=prediction["score"],
        )

    def keep_known(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows identified as a known language with at least ``min_score``, with only the input columns.

        A filter with no languages cannot classify, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
        is_known = (F.col("verdict.lang_pred") != UNDETERMINED) & (
            F.col("verdict.score") >= min_score
        )
        return restore_columns(self._judged(docs).filter(is_known), docs)

    def _judged(self, docs: DataFrame) -> DataFrame:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.languages, self.masks, self.false_positive_rates)
        )
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = LanguageFilter(*broadcast_model.value)
            return pa.array(
                [model._decide(text) for text in iter_text_bytes(texts)], result_type
            )

        text = F.col("text").cast("string")
        # Mark the UDF nondeterministic, or Spark re-evaluates it for every filter on its result.
        return stash_columns(
            docs,
            verdict=predict_language.asNondeterministic()(
                F.when(text.rlike(_LETTER_PATTERN), text)
            ),
        )

    def _decide(self, text: bytes) -> tuple[str, float]:
        if not (text and self.languages):
            return UNDETERMINED, 0.0
        ngrams = _byte_ngrams(text)
        hits = np.zeros((len(self.masks), 8))
        shift = 33 - self.masks.shape[1].bit_length()
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            slots = (
                np.outer(
                    np.uint32(_HASH_MULTIPLIERS),
                    ngrams[start : start + _NGRAMS_PER_STEP],
                )
                >> shift
            )
            for hit_counts, masks in zip(hits, self.masks):
                hit_counts += (
                    np.bincount(np.bitwise_and.reduce(masks.take(slots)), minlength=256)
                    @ _BYTE_TO_BITS
                )
        fp_rates = self.false_positive_rates
        scores = (hits.ravel()[: len(fp_rates)] / len(ngrams) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return self.languages[scores.argmax()], max(float(scores.max()), 0.0)


def _byte_ngrams(text: bytes) -> np.ndarray:
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_SEPARATORS_TO_SPACE)
        .split()
    )
    return sliding_int_view(b" " + b" ".join(words) + b"  ", "<u4")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for chunk in split_batches([batch]):
            for lang in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ngrams, n = np.unique(
                    np.concatenate(list(map(_byte_ngrams, iter_text_bytes(texts)))),
                    return_counts=True,
                )
                counts.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": np.int64(ngrams),
                            "n": n,
                        }
                    )
                )
        summed = (
            pa.concat_tables(counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from summed.rename_columns({"n_sum": "n"}).to_batches()


def _build_bitset_words(
    counts: DataFrame, totals: dict[str, int], slot_bits: int
) -> DataFrame:
    """Pack each language's slice into 64-bit words, giving at most one row per language for every 64 slots."""
    lang_position = F.array_position(F.lit(list(totals)), F.col("lang")).cast("int")
    rates = counts.withColumn(
        "rate", F.col("n") / F.element_at(F.lit(list(totals.values())), lang_position)
    )
    min_rate = F.greatest(
        F.lit(_LEAST_RATE),
        _LEAST_RELATIVE_RATE * F.max("rate").over(Window.partitionBy("gram")),
    )
    slots = F.array(
        *(
            F.shiftright(F.col("gram") * multiplier % 2**32, 32 - slot_bits)
            for multiplier in _HASH_MULTIPLIERS
        )
    )
    frequent_ngrams = rates.withColumn("least", min_rate).filter("rate >= least")
    return (
        frequent_ngrams.select(
            (lang_position - 1).alias("language"), F.explode(slots).alias("slot")
        )
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    )
