"""Token files: frequent ids in one byte, rarer ones in more, with the lengths in separate control bytes.

Ids are replaced by their frequency rank in the corpus. A rank takes 1 to 4 bytes; its length stands as two
bits in a control byte that covers four ranks. A decoder reads the lengths of four ids from a table of 256
rows and gathers all data bytes at once. Files hold documents in ascending id order, shard after shard.

A file is a row of blocks. A block starts with three 64-bit numbers (documents, ids, data bytes), followed by
the document ids, a byte for each that marks a null id, the number of ids of each document, the control bytes
and the data bytes. All numbers are little-endian. Beside the files stand two small tables: ``ids`` names the
token id of each rank, ``shards`` the number of ids in each file.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored
from bizlens.llm.shared_files import new_file, open_file
from bizlens.session import run_dir

#: No token crosses the border before a space, unless white space stands on both sides of that space. Texts are
#: encoded in pieces cut at spaces; those with such a run are only cut before a single space and a letter or digit.
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
WORD_START = re.compile(r" (?=[^\W_])")
#: Marks at the end of a word are tokens of their own, so that a word is encoded once whatever marks follow it.
MARKS, LAST_LATIN = '.,;:!?)#$%&*|<>"', "\u024f"
CACHED_PIECES = 400_000
PIECES_AT_ONCE = 20_000
ROWS_AT_ONCE = 1000
BLOCK_IDS = 1 << 18
SHARD_DOCS = 4000
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class PieceIds(dict):
    """Token ids of text pieces as little-endian numbers of ``dtype``, kept while a worker lives.

    A key is the text of a piece without the space before it. The tokenizer must be a byte-level one. When
    ``CACHED_PIECES`` are held they become the ``older`` ones, of which those that still occur are taken over.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        cut = self.tokenizer.pre_tokenizer
        self.marks = MARKS if cut and len(cut.pre_tokenize_str("a.")) == 2 else ""
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary, added = self.tokenizer.get_vocab(), self.tokenizer.get_added_tokens_decoder()
        #: Bytes of text behind each id: byte-level tokens are written with one character for each byte.
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token.encode()) if i in added else len(token)

    def ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def add(self, pieces: list[str]) -> None:
        """Encode new pieces as one text, which costs far less than one by one, and cut the ids where pieces end."""
        data = self.ids([" " + " ".join(pieces)])[0]
        reached = np.cumsum(self.widths[np.frombuffer(data, dtype=self.dtype)])
        ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        cuts = np.searchsorted(reached, ends)
        if reached[-1] != ends[-1] or not np.array_equal(reached[cuts], ends):
            raise ValueError("the tokenizer is not a byte-level one that keeps words apart")
        start = 0
        for piece, end in zip(pieces, ((cuts + 1) * np.dtype(self.dtype).itemsize).tolist()):
            self[piece] = data[start:end]
            start = end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text. Python sees every different piece once; Arrow splits the texts and joins the ids."""
        texts = [t or "" for t in texts]
        if any(map(SPACE_RUN.search, texts)):
            pieces = pa.array([WORD_START.split(t) if SPACE_RUN.search(t) else t.split(" ") for t in texts], pa.list_(pa.large_string()))
        else:
            pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds, places = pieces.offsets.to_numpy(), pieces.flatten().dictionary_encode()
        found, places = places.dictionary.to_numpy(zero_copy_only=False).tolist(), places.indices
        self.learn(found)
        ids = pa.array(map(self.__getitem__, found), pa.large_binary()).take(places)
        ends, data = np.frombuffer(ids.buffers()[1], dtype=np.int64), memoryview(ids.buffers()[2])
        starts = self.ids([found[i] for i in places.to_numpy()[bounds[:-1]]])
        return [start + data[i:j] for start, i, j in zip(starts, ends[bounds[:-1] + 1].tolist(), ends[bounds[1:]].tolist())]

    def learn(self, pieces: list[str]) -> None:
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        new = {p for p in pieces if p not in self}
        known = {p: self.older[p] for p in new if p in self.older}
        self.update(known)
        new.difference_update(known)
        spaced = [p for p in new if not p or p[0].isspace()]
        self.update(zip(spaced, self.ids([" " + p for p in spaced])))
        stems = {p: stem for p in new.difference(spaced) if (stem := p.rstrip(self.marks)) != p and stem[-1:].isalpha() and stem[-1] <= LAST_LATIN}
        new = [p for p in new.difference(spaced, stems).union(stems.values()) if p not in self]
        for i in range(0, len(new), PIECES_AT_ONCE):
            self.add(new[i:i + PIECES_AT_ONCE])
        marks = {p[len(stem):] for p, stem in stems.items()}
        marks = dict(zip(marks, self.ids(list(marks))))
        self.update({p: self[stem] + marks[p[len(stem):]] for p, stem in stems.items()})


@cache
def piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit ranks."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[:len(ranks)] = sizes - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    used = np.arange(4) < sizes[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    sizes = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    ranks = np.zeros((count, 4), dtype=np.uint8)
    ranks[np.arange(4) < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return ranks.view("<u4").ravel()


def _block(docs: list[tuple[int | None, np.ndarray]], rank_of: np.ndarray) -> bytes:
    ids = np.concatenate([d[1] for d in docs])
    control, data = pack_ranks(rank_of[ids])
    return b"".join([
        np.array([len(docs), len(ids), len(data)], dtype="<i8").tobytes(), np.array([d[0] or 0 for d in docs], dtype="<i8").tobytes(),
        bytes(d[0] is None for d in docs), np.array([len(d[1]) for d in docs], dtype="<i8").tobytes(), control, data])


def read_blocks(folder: str, name: str, id_of: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    """Documents of a token file: their id and token ids, in order."""
    with open_file(folder, name) as file:
        while head := file.read(24):
            docs, count, size = np.frombuffer(head, dtype="<i8").tolist()
            doc_ids, nulls = np.frombuffer(file.read(8 * docs), dtype="<i8").tolist(), file.read(docs)
            ends = np.cumsum(np.frombuffer(file.read(8 * docs), dtype="<i8"))
            ids = id_of[unpack_ranks(file.read(-(-count // 4)), file.read(size), count)]
            for doc_id, null, part in zip(doc_ids, nulls, np.split(ids, ends[:-1])):
                yield None if null else doc_id, part


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode all texts and write them to ``folder``, with the tables that a reader needs.

    Every document ends with ``end_id``; a null text is empty. Null ids come first, and rows with one id
    stand in the order of their text's hash. The driver holds one number for each id of the vocabulary.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = piece_ids(tokenizer), np.array([end_id], dtype=dtype).tobytes()
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                ids = pa.array([x + end for x in pieces.encode(part["text"].to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays([part["id"], part["place"], ids], ["id", "place", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype=dtype), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "uses"])

    dtype = piece_ids(tokenizer).dtype
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col]).alias("place"), docs[text_col].alias("text"))
    encoded = stored(rows.mapInArrow(encode, "id long, place long, ids binary"), "token-ids", "zstd")
    uses = encoded.select("ids").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses")).collect()
    id_of = np.array([r["id"] for r in sorted(uses, key=lambda r: (-r["uses"], r["id"]))] or [end_id], dtype="<u4")
    rank_of = np.zeros(int(id_of.max()) + 1, dtype="<u4")
    rank_of[id_of] = np.arange(len(id_of))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokens, held, waiting = TaskContext.get().partitionId(), 0, [], 0
        with new_file(folder, f"tokens-{shard:07d}") as out:
            for batch in batches:
                for doc_id, ids in zip(batch["id"].to_pylist(), batch["ids"]):
                    held.append((doc_id, np.frombuffer(ids.as_py(), dtype=dtype)))
                    waiting += len(held[-1][1])
                    if waiting >= BLOCK_IDS:
                        out.write(_block(held, rank_of))
                        tokens, held, waiting = tokens + waiting, [], 0
            if held:
                out.write(_block(held, rank_of))
        yield pa.RecordBatch.from_pylist([{"shard": shard, "tokens": tokens + waiting}])

    shards = max(1, round(encoded.count() / SHARD_DOCS))
    ordered = encoded.repartitionByRange(shards, "id", "place").sortWithinPartitions("id", "place")
    ordered.select("id", "ids").mapInArrow(write, "shard long, tokens long").write.parquet(f"{folder}/shards")
    ranks = pa.table({"rank": np.arange(len(id_of)), "id": id_of.astype(np.int64)})
    docs.sparkSession.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ids")


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` back, whichever session wrote them: rows (``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``), one per document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, start in zip(batch["shard"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, ids in read_blocks(folder, f"tokens-{shard:07d}", id_of):
                    rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())})
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int64()) for c in rows[0]]))

    shards = spark.read.schema("shard long, tokens long").parquet(f"{folder}/shards")
    id_of = spark.read.schema("rank long, id long").parquet(f"{folder}/ids").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    starts = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    spread = stored(starts, "token-starts").repartitionByRange(max(1, shards.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents and return what they hold. TOKENIZER_DIR names the tokenizers' folder."""
    folder = run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_corpus(spark, data_dir), folder, tokenizer)
    return read_token_digests(spark, folder)
