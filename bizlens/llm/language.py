"""Language identification by error-correcting output codes.

Every language gets a codeword. One binary classifier per bit tells from a text's letter trigrams whether the bit is set,
that is, whether the text is in one of the languages whose codeword has it. Codewords differ in about half of their
bits, so a few wrong bits do not change the language. Decoding weighs every bit by how well it parts its
languages and picks the codeword with the least loss; texts between two codewords are flagged.

The classifiers are fitted from trigram counts of all training texts, which add up over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus
from bizlens.llm.toxicity import held_out

UNKNOWN = "und"
#: Trigrams are hashed to this many bits.
SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
#: Bytes of text whose trigrams are held at once.
BYTES_AT_ONCE = 4_000_000
#: A text is ambiguous when its language is less likely than this, or when its codeword leads the next one by less than
#: this part of what a clear text gives.
LEAST_SCORE, LEAST_LEAD = 0.75, 0.3
#: Trigrams of a text that count as independent evidence.
EVIDENCE = 50

_SPACE = 32
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_CLEAN = np.where(_LETTERS, np.arange(256), _SPACE).astype(np.uint32)


def trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed trigrams of lower-cased texts, a group of texts at a time.

    Yields the place of the group's first text, the slots of all its trigrams, and where each text's slots end. Trigrams
    are taken over UTF-8 bytes around every letter byte; anything in ASCII but letters is a space. Null texts have none.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.binary_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
        joined = " ".join(["", *lowered.slice(start, stop - start).to_pylist(), ""]).encode()
        codes = _CLEAN[np.frombuffer(joined, np.uint8)]
        letters = np.flatnonzero(codes != _SPACE)
        packed = (codes[letters - 1] << 16) | (codes[letters] << 8) | codes[letters + 1]
        slots = (packed * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
        last_bytes = np.cumsum(sizes[start:stop] + 1)
        yield start, slots, np.searchsorted(letters, last_bytes)
        start = stop


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (``lang``, ``slot``, ``n``) of the trigrams of each language in a task's texts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy().astype(np.int64)
        for start, slots, ends in trigrams(batch["text"]):
            places = np.repeat(codes[start:start + len(ends)], np.diff(ends, prepend=0)) * SLOTS + slots
            tables = np.bincount(places, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
            for name, table in zip(names, tables):
                counts[name] = counts.get(name, 0) + table
    for lang, table in counts.items():
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(used)), pa.array(used, pa.int32()), pa.array(table[used])], ["lang", "slot", "n"])


def codewords(count: int) -> np.ndarray:
    """Codewords of ``count`` languages as rows of 1 and -1. Any two differ in half of the bits, rounded up.

    Bit j of codeword i is the parity of the bits that i and j have in common, counting both from one.
    """
    numbers = np.arange(1, 1 << count.bit_length(), dtype=np.uint32)
    return 1 - 2 * (np.bitwise_count(numbers[:count, None] & numbers) % 2).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Codeword of every language, and per bit the weight of every trigram slot and the worth of the bit."""
    languages: tuple[str, ...] = ()
    codes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS, 0), dtype=np.float32))
    worth: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean trigram weight per text and bit, about 1 or -1 for a clear bit, and the number of trigrams."""
        total, count = np.zeros((len(texts), self.weights.shape[1])), np.zeros(len(texts))
        for start, slots, ends in trigrams(texts):
            sizes = np.diff(ends, prepend=0)
            filled = np.flatnonzero(sizes)
            if len(filled):
                starts = (ends - sizes)[filled]
                for bit in range(total.shape[1]):
                    total[start + filled, bit] = np.add.reduceat(self.weights[:, bit][slots], starts, dtype=np.float64)
            count[start:start + len(ends)] = sizes
        return total / np.maximum(count, 1)[:, None], count

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each text's language, its likelihood among the languages, and whether the text is ambiguous."""
        margins, count = self.margins(texts)
        loss = np.stack([np.log1p(np.exp(-2 * margins * code)) @ self.worth for code in self.codes], axis=1)
        likely = np.exp((loss.min(axis=1, keepdims=True) - loss) * np.minimum(count, EVIDENCE)[:, None])
        score, ranks = 1 / likely.sum(axis=1), np.argsort(loss, axis=1, kind="stable")
        best, doubtful = ranks[:, 0], score < LEAST_SCORE
        if len(self.codes) > 1:
            row, second = np.arange(len(loss)), ranks[:, 1]
            clear = 2 * (self.codes[best] != self.codes[second]) @ self.worth
            doubtful |= loss[row, second] - loss[row, best] < LEAST_LEAD * clear
        return best, score, doubtful


def fit_codes(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit one classifier per bit from the trigram counts of each language (rows).

    A classifier weighs a trigram by the log ratio of its mean share in the languages with and without the bit. It is
    shifted and scaled so that the closest two languages on both sides average 1 and -1.
    """
    if not languages:
        return LanguageModel()
    codes = codewords(len(languages))
    codes = codes[:, np.abs(codes.sum(axis=0)) < len(languages)] if len(languages) > 1 else codes
    found = counts / counts.sum(axis=1, keepdims=True)
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    weights, worth = [], []
    for bit in codes.T:
        if len(languages) == 1:
            weights.append(np.zeros(SLOTS))
            worth.append(1.0)
            continue
        ratio = np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0))
        expected = found @ ratio
        low, high = expected[bit > 0].min(), expected[bit < 0].max()
        gap = max(low - high, 1e-3)
        weights.append((2 * ratio - low - high) / gap)
        worth.append(gap)
    return LanguageModel(tuple(languages), codes, np.array(weights, dtype=np.float32).T.copy(), np.array(worth) / np.sum(worth))


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages named in ``lang_col`` from all texts; rows without a language or text are left out.

    The driver receives one number per language and trigram slot, however many texts there are. A language needs a
    text with a letter to be learned.
    """
    rows = docs.select(docs[text_col].alias("text"), docs[lang_col].cast("string").alias("lang")).where("text is not null and lang is not null")
    found = rows.mapInArrow(count_trigrams, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((len(languages), SLOTS))
    if languages:
        counts[pc.index_in(found["lang"], pa.array(languages)).to_numpy(), found["slot"].to_numpy()] = found["n"].to_numpy()
    return fit_codes(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id``, ``lang_pred``, ``score``, ``ambiguous``), one per document.

    Texts that are null or have no letter, and all texts when no language was learned, are ``und`` with score 0. Equal
    losses go to the language that sorts first.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False)
            if not model.languages:
                written = pa.array([False] * len(batch), pa.bool_())
                place, score, doubtful = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch)), np.zeros(len(batch), dtype=bool)
            else:
                place, score, doubtful = model.decode(batch["text"])
            named = pa.array([*model.languages, UNKNOWN]).take(pa.array(place))
            yield pa.RecordBatch.from_arrays([
                batch["id"], pc.if_else(written, named, UNKNOWN), pc.if_else(written, pa.array(score), 0.0),
                pc.or_(pc.invert(written), pa.array(doubtful))], ["id", "lang_pred", "score", "ambiguous"])

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")) \
        .mapInArrow(add, "id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out quarter."""
    docs = read_corpus(spark, data_dir)
    model = train_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score", "ambiguous")
