"""Toxicity scores from how well two zstandard dictionaries compress a text.

One dictionary holds the words that mark toxic documents, the other those of ordinary ones. Every word of a
text is a window: a toxic word, or one that shares a long stem with some, shrinks more with the toxic
dictionary. A document's gains, counted by size, go through a logistic curve fitted on labelled documents,
which calibrates how many windows of which gain make a document toxic.

The format spends some bytes on any compressed block, so a short word alone would always be stored as it is.
Each window therefore stands between two copies of a frame that both dictionaries hold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus

WORD = re.compile(r"[^\W\d_]+")
FRAME = bytes(range(1, 9)) + bytes(range(14, 30))
LARGEST_GAIN = 13
LEAST_GAIN = 3
CACHED_WORDS = 400_000
#: The ordinary dictionary has as many words as the toxic one, but this number at least.
LEAST_ORDINARY = 80


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class Gains(dict):
    """Bytes that a word saves with the toxic dictionary over the ordinary one, from 0 to LARGEST_GAIN."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self.compressors = [zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False) for d in (ordinary, toxic)]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        window = FRAME + b" " + word.encode() + b" " + FRAME
        ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
        self[word] = gain = min(LARGEST_GAIN, max(0, ordinary - toxic))
        return gain

    def features(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        counts = np.bincount(np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words)),
                             minlength=LARGEST_GAIN + 1)[LEAST_GAIN:]
        return np.r_[1.0, np.log1p(counts), np.sqrt(counts / (len(words) + 10))]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the logistic curve; without weights every score is 0."""
    ordinary: bytes = b""
    toxic: bytes = b""
    weights: tuple[float, ...] = ()

    def scorer(self):
        if not self.weights:
            return lambda text: 0.0
        gains, weights = Gains(self.ordinary, self.toxic), np.array(self.weights)
        return lambda text: float(1 / (1 + math.exp(-np.clip(gains.features(text) @ weights, -30, 30))))


def fit_toxicity(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Build both dictionaries from labelled texts and calibrate the scores on the same texts.

    Copies of a text with the same label count once.
    """
    texts, toxic = zip(*dict.fromkeys(zip(texts, toxic))) if texts else ((), ())
    found, docs = (Counter(), Counter()), Counter(toxic)
    if len(docs) < 2:
        return ToxicityModel()
    for text, label in zip(texts, toxic):
        found[label].update(set(words_of(text)))

    def contrast(word: str) -> float:
        """How many standard errors the word's share of toxic documents lies above that of ordinary ones."""
        in_toxic, in_ordinary = found[1][word], found[0][word]
        share = (in_toxic + in_ordinary) / len(texts)
        error = math.sqrt(share * (1 - share) * (1 / docs[0] + 1 / docs[1]))
        return (in_toxic / docs[1] - in_ordinary / docs[0]) / error if error else 0.0

    marked = {w: contrast(w) for w, n in found[1].items() if n >= 5}
    marking = sorted((w for w, c in marked.items() if c > 5), key=lambda w: (marked[w], w))
    ordinary = sorted(found[0].keys() - set(marking), key=lambda w: (found[0][w], w))[-max(LEAST_ORDINARY, len(marking)):]
    dictionaries = [" ".join(["", *words, ""]).encode() + FRAME for words in (ordinary, marking)]
    gains = Gains(*dictionaries)
    return ToxicityModel(*dictionaries, tuple(_logistic(np.array([gains.features(t) for t in texts]), np.array(toxic))))


def _logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression with squared penalty by Newton's method; the first column is constant."""
    weights, shrink = np.zeros(rows.shape[1]), penalty * np.r_[1e-6, np.ones(rows.shape[1] - 1)]
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - shrink * weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(shrink), slope)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 10_000) -> ToxicityModel:
    """Fit on at most ``sample_docs`` labelled documents, picked by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. Rows with a null id or label
    are left out.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_docs)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow()
    return fit_toxicity(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id``, ``score``), one per document; null and empty texts are scored as texts without words."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["id"], scores], ["id", "score"])

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(add, "id long, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([score(t.as_py()) < threshold for t in batch[text_col]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a quarter of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
