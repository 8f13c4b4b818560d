"""MinHash fingerprints of documents and near duplicates found with them.

A text's word shingles are hashed, and the smallest value under each of many universal hash functions forms its
signature. The share of equal places in two signatures estimates the Jaccard likeness of their shingle sets.

Texts that agree on a whole band of places are candidates for near duplicates. In each band's bucket they are first
compared with one text, not with each other, and linked where their shingle sets are alike enough; this settles large
groups with few comparisons. What is still apart then is joined on the rarest shingles, of which alike texts always
share one, so that every link between candidates is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bizlens.llm.corpus import connected_components, read_corpus, stored

PLACES = 128
SHINGLE_WORDS = 5
#: What ends a word.
SPACES = " \t\n\r\v\f"
HASHES_AT_ONCE = 1024
PART_DOCS = 500
MOST_PARTS = 4096
#: 20 bands of 4 places miss a pair of likeness 0.8 once in 38,000 times, and more alike pairs less often.
BANDS, BAND_PLACES = 20, 4
LEAST_LIKENESS = 0.8
#: Up to this number of hashes (8 bytes each) are sent to every executor; more are joined by a shuffle.
MOST_SENT = 4_000_000
#: Rounds that compare a bucket's texts with a single one before all that is left apart is joined.
HEAD_ROUNDS = 3
#: Shingles are counted in so many slots; slots that several share only make the order by frequency less sharp.
SLOTS = 1 << 21
#: A shingle is joined in several parts if more than this number of longer texts have it among their rarest.
SALT_ROWS = 2000

_random = np.random.default_rng(42)
#: (a, b) of the functions h -> (a * h + b) mod 2**64, of which the upper 32 bits count; a is odd.
FACTORS = _random.integers(1 << 63, size=PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(1 << 63, size=PLACES, dtype=np.uint64)
WORD_FACTORS = _random.integers(1 << 63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Kept between texts, as fresh memory for every block of shingles takes longer than the hashing itself.
_values = np.empty((HASHES_AT_ONCE, PLACES), dtype=np.uint64)
HIGHEST = np.full(PLACES, np.iinfo(np.uint64).max)


def run_hashes(words: list[bytes]) -> np.ndarray:
    """Hashes of all runs of five words; fewer words are one run, no words give none."""
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(42)), dtype=np.uint64, count=len(words))
    count = max(1, len(hashes) - SHINGLE_WORDS + 1) if len(hashes) else 0
    total = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(WORD_FACTORS[:len(hashes)]):
        total += hashes[i:i + count] * factor
    return total ^ total >> np.uint64(29)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def shingle_hashes(text: str) -> np.ndarray:
    """Hashes of the text's shingles, in their order."""
    return run_hashes(words_of(text))


def lowest(hashes: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The smallest value of shingles under each of the first ``places`` hash functions, in 64 bits."""
    low = HIGHEST[:places]
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE, None]
        values = np.multiply(part, FACTORS[:places], out=_values[:len(part), :places])
        values += SHIFTS[:places]
        low = np.minimum(low, values.min(axis=0))
    return low


def lowest_in(hashes: np.ndarray, ranges: list[tuple[int, int]]) -> list[np.ndarray]:
    """``lowest`` for several ranges of a text's shingles, which may overlap; no shingle is hashed twice."""
    cuts = sorted({min(max(cut, 0), len(hashes)) for cut in chain((0, len(hashes)), *ranges)})
    parts = [(start, end, lowest(hashes[start:end])) for start, end in pairwise(cuts)]
    return [reduce(np.minimum, (low for start, end, low in parts if first <= start and end <= last), HIGHEST) for first, last in ranges]


def upper_bits(low: np.ndarray) -> np.ndarray:
    return (low >> np.uint64(32)).astype(">u4")


def signature(text: str, places: int = PLACES) -> np.ndarray:
    """The smallest value of the text's shingles under each of the first ``places`` hash functions."""
    return upper_bits(lowest(shingle_hashes(text), places))


def seam_hashes(head: list[bytes], tail: list[bytes], touching: bool) -> np.ndarray:
    """Hashes of the shingles of a text made of the start of one text and the start of another, except for the first
    ``len(head) - 5`` of the one and those from the second to the ``len(tail) - 5``th of the other.

    The last word of either part may be cut off. ``touching`` parts have no space between them. Both have six words or more."""
    n = SHINGLE_WORDS
    middle = [*head[-n:-1], head[-1] + tail[0], *tail[1:n]] if touching else head[-n:] + tail[:n]
    return np.concatenate([run_hashes(middle), run_hashes(tail[-n:])])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard likeness of the texts with these signatures."""
    return float(np.mean(a == b))


def band_hashes(text: str) -> list[int]:
    """One signed 64-bit hash for each band of the text's signature."""
    bands = signature(text, BANDS * BAND_PLACES).reshape(BANDS, BAND_PLACES)
    return np.array([xxh64_intdigest(band.tobytes(), i) for i, band in enumerate(bands)], dtype=np.uint64).view(np.int64).tolist()


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two sets given as arrays of unique values; two empty sets are equal."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sorted shingle hashes (32 bits each) of the ``texts`` (``text_hash``, ``text``) whose hash is ``wanted``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(t.as_py()).astype("<u4")).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["text_hash"], pa.array(sets, pa.binary())], ["text_hash", "shingles"])

    # One row of every text is named, so that copies are neither hashed nor shuffled.
    wanted = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted
    return stored(texts.join(wanted, ["text_hash", "id"], "left_semi").select("text_hash", "text")
                  .mapInArrow(add, "text_hash long, shingles binary"), "minhash-shingles").dropDuplicates(["text_hash"])


def alike(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of text hashes whose shingle sets have a Jaccard likeness of at least 0.8."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*([np.frombuffer(x.as_py(), dtype="<u4") for x in batch[c]] for c in ("of_a", "of_b")))
            yield batch.select(["a", "b"]).filter(pa.array([jaccard(*x) >= LEAST_LIKENESS for x in both], pa.bool_()))

    return pairs.join(sets.select(F.col("text_hash").alias("a"), F.col("shingles").alias("of_a")), "a") \
        .join(sets.select(F.col("text_hash").alias("b"), F.col("shingles").alias("of_b")), "b") \
        .select("a", "b", "of_a", "of_b").mapInArrow(verify, "a long, b long")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each text of ``sets`` (``text_hash``, ``root``, ``shingles``) that other texts may have too.

    Rows (``text_hash``, ``root``, ``size``, ``place``, ``shingle``); ``place`` counts from the rarest shingle of the
    text. If a text of n shingles is alike (0.8) to one that is no longer, they share one of its first n // 5 + 1.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, found = np.unique(np.frombuffer(b"".join(batch["shingles"].to_pylist()), dtype="<u4") % SLOTS, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(found)], ["slot", "n"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles in enumerate(batch["shingles"]):
                own = np.frombuffer(shingles.as_py(), dtype="<u4")
                often = frequency[own % SLOTS]
                first = np.lexsort((own, often))[:len(own) // 5 + 1]
                places = np.flatnonzero(often[first] > 1)
                yield pa.RecordBatch.from_arrays([
                    *(pa.repeat(batch[c][i], len(places)) for c in ("text_hash", "root")), pa.repeat(pa.scalar(len(own), pa.int32()), len(places)),
                    pa.array(places.astype(np.int32)), pa.array(own[first[places]].view(np.int32))], ["text_hash", "root", "size", "place", "shingle"])

    counts = sets.select("shingles").mapInArrow(tally, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, dtype=np.uint32)
    frequency[counts["slot"].to_numpy()] = np.minimum(counts["n"].to_numpy(), np.iinfo(np.uint32).max)
    return stored(sets.select("text_hash", "root", "shingles").mapInArrow(
        pick, "text_hash long, root long, size int, place int, shingle int"), "minhash-rare")


def possible_links(sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts with different ``root``, among them all with a likeness of 0.8 or more.

    The shorter of two alike texts shares one of its first n // 9 + 1 shingles with the longer one, as both have at
    least 8/9 of its n shingles in common. For their rarest common shingle, enough shingles must follow in both.
    """
    rare = rare_shingles(sets)
    shorter = F.col("place") <= F.floor(F.col("size") / 9)
    keys = rare.groupBy("shingle").agg(F.count("*").alias("n"), F.count_if(shorter).alias("n_shorter"), F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("n_shorter > 0 and low < high").select("shingle", F.ceil(F.col("n") / SALT_ROWS).cast("int").alias("salts"))
    rare = rare.join(keys, "shingle")
    x = rare.where(shorter).withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).alias("x")
    y = rare.withColumn("salt", F.pmod(F.xxhash64("text_hash"), F.col("salts")).cast("int")).alias("y")
    return x.join(y, ["shingle", "salt"]).where(
        "x.root <> y.root and (x.size < y.size or x.size = y.size and x.text_hash < y.text_hash) and 5 * x.size >= 4 * y.size "
        "and 9 * least(x.size - x.place, y.size - y.place) >= 4 * (x.size + y.size)") \
        .select(F.least("x.text_hash", "y.text_hash").alias("a"), F.greatest("x.text_hash", "y.text_hash").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id``, ``text_hash``, ``component``), one for each different pair of id and text.

    ``component`` is the smallest id reachable over links between texts of likeness 0.8 or more; equal texts are
    linked. Null texts are empty, and texts without words are alike. A null id is never the smallest unless its whole
    group has none. Every pair of texts that share a bucket is linked if it is alike.
    """
    def with_roots(some: DataFrame, roots: DataFrame | None) -> DataFrame:
        if not roots:
            return some.withColumn("root", F.col("text_hash"))
        return some.join(roots, some["text_hash"] == roots["node"], "left") \
            .select(*some.columns, F.coalesce("root", "text_hash").alias("root"))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([band_hashes(t.as_py()) for t in batch["text"]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], found], ["id", "text_hash", "bands"])

    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    rows = stored(texts.mapInArrow(bands, "id long, text_hash long, bands array<long>"), "minhash-bands")
    once = rows.groupBy("text_hash").agg(F.min_by("bands", F.struct(F.col("id").isNull(), "id")).alias("bands"),
                                         F.min("id").alias("id"))
    members = once.select("text_hash", "id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    members = stored(members.join(shared, "bucket"), "minhash-buckets")
    sets = shingle_sets(texts, members.select("text_hash", "id").distinct())
    links = roots = tried = None
    for turn in range(HEAD_ROUNDS):
        apart = with_roots(members.select("text_hash", "bucket"), roots)
        order = F.xxhash64("text_hash", "bucket", F.lit(turn)) if turn > 1 else F.col("text_hash") if turn else F.bitwise_not("text_hash")
        heads = apart.groupBy("bucket").agg(F.min_by(F.struct("text_hash", "root"), order).alias("head"))
        met = apart.join(heads, "bucket").where("root <> head.root").groupBy("text_hash", F.col("head.text_hash").alias("head")).count()
        if not turn:  # most texts are settled by the text they meet most often
            met = met.groupBy("text_hash").agg(F.max_by("head", F.struct("count", "head")).alias("head"))
        pairs = met.select(F.least("text_hash", "head").alias("a"), F.greatest("text_hash", "head").alias("b")).distinct()
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "minhash-pairs")
        tried = tried.union(pairs) if tried else pairs
        found = stored(alike(sets, pairs), "minhash-links")
        if turn and found.isEmpty():
            break
        links = links.union(found) if links else found
        roots = connected_components(links)
    # Buckets of two texts are settled: their only pair has been compared.
    apart = with_roots(members.where("texts > 2").select("text_hash", "bucket"), roots)
    mixed = apart.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    left = apart.join(mixed, "bucket", "left_semi").select("text_hash", "root").distinct()
    pairs = possible_links(stored(sets.join(left, "text_hash"), "minhash-apart")).join(tried, ["a", "b"], "left_anti")
    found = stored(alike(sets, stored(pairs, "minhash-pairs")), "minhash-links")
    if not found.isEmpty():
        roots = connected_components(links.union(found))
    rows = rows.select("id", "text_hash").distinct()
    rows = with_roots(rows, roots)
    smallest = rows.groupBy("root").agg(F.min("id").alias("component"))
    return rows.join(smallest, "root").select("id", "text_hash", "component")


def with_next(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as (``id``, ``text``, ``component``, ``extra``), dealt and sorted so that each partition runs through
    ascending ids and ends with an ``extra`` copy of the document that follows its last one; the first follows the last.

    ``groups`` comes from ``near_duplicates``. Its rows travel along, each just before the documents it is about, with a
    null text; so texts are shuffled only once. Null texts of documents are empty and null ids come last. Rows with the
    same id stand in the order of their text's hash.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    parts = min(MOST_PARTS, max(1, round(rows.count() / PART_DOCS)))
    found = rows.agg(F.min("id"), F.percentile_approx("id", [i / parts for i in range(parts)], 20 * parts)).first()
    firsts = sorted({found[0], *(found[1] or [])} - {None}) or [0]
    bounds = F.array(*(F.lit(b).cast("long") for b in firsts))
    part = F.when(F.col("id").isNull(), len(firsts) - 1).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("id"))) - 1)
    copies = F.when(F.element_at(bounds, F.col("part") + 1) == F.col("id"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    both = rows.select("id", F.xxhash64("text").alias("text_hash"), "text", F.lit(None).cast("long").alias("component")) \
        .union(groups.select("id", "text_hash", F.lit(None).cast("string"), "component"))
    dealt = both.withColumn("part", part).select("*", F.explode(copies).alias("extra")).where("text is not null or not extra") \
        .withColumn("part", F.when(F.col("extra"), F.pmod(F.col("part") - 1, F.lit(len(firsts)))).otherwise(F.col("part")))
    return dealt.repartitionById(len(firsts), "part") \
        .sortWithinPartitions("extra", F.col("id").asc_nulls_last(), "text_hash", F.col("text").isNotNull()) \
        .select("id", "text", "component", "extra")


def fingerprint_changes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far each document's fingerprint moves when its second half is replaced by the start of the next one, and
    the smallest id of its group of near duplicates (``component_id``)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = component = None
        for batch in batches:
            rows = []
            for doc_id, text, group, extra in zip(batch["id"].to_pylist(), batch["text"], batch["component"].to_pylist(), batch["extra"].to_pylist()):
                text = text.as_py()
                if text is None:
                    component = group
                    continue
                head = text[:len(text) - len(text) // 2]
                head_words, tail = words_of(head), text[:last["n_chars"] // 2] if last else ""
                tail_words = words_of(tail)
                # Shingles that an edited text shares with its two sources are hashed once for both.
                whole, kept, lent = lowest_in(shingle_hashes(text), [
                    (0, len(text)), (0, len(head_words) - SHINGLE_WORDS), (1, len(tail_words) - SHINGLE_WORDS)])
                own = upper_bits(whole)
                if last:
                    edited = last["head"] + tail
                    if min(len(last["words"]), len(tail_words)) > SHINGLE_WORDS:
                        touching = not (last["head"][-1] in SPACES or tail[0] in SPACES)
                        seam = lowest(seam_hashes(last["words"], tail_words, touching))
                        changed = upper_bits(reduce(np.minimum, (last["kept"], seam, lent)))
                    else:
                        changed = signature(edited)
                    rows.append({
                        "doc_id": last["id"], "n_chars": last["n_chars"], "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                        "fingerprint": last["own"].tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
                        "near_edited": likeness(last["own"], changed), "near_next": likeness(last["own"], own),
                        "component_id": last["component"]})
                last = {"id": doc_id, "n_chars": len(text), "head": head, "words": head_words, "kept": kept, "own": own, "component": component}
                if extra:
                    break
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
            if extra:
                return

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in (
        "edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("component_id", pa.int64())])
    return with_next(docs, near_duplicates(docs, id_col, text_col), id_col, text_col).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, "
                 "near_next double, component_id long")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document and of its edited text, with their likeness and its near-duplicate group."""
    return fingerprint_changes(read_corpus(spark, data_dir))
