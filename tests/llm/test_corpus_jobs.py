"""Corpus jobs against brute-force versions on small invented texts."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import (corpus, minhash, mixing, packing, pii, quality, repeats, simhash, token_files,
                         toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, fingerprint string, id int"


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta omega sigma kappa theta zeta rho".split()) + str(rng.randrange(40)) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, a periodic text, no words, null, non-ASCII."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 50)
    near = base.replace(base.split()[60], "changed")
    return [base, base, near, f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}", f"{passage} {sentence(rng, 9)}", "ab " * 300, "", " \n\t", None,
            "é😀 naïve " * 3, sentence(rng, 3000), "A b", "a B", *(sentence(rng, rng.randrange(1, 200)) for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "taken", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups_match_all_pairs(docs, texts):
    got = {r["id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = np.array([simhash.fingerprint(t) for t in texts], dtype=np.uint64)
    left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    root = simhash.settle(len(texts), left, right)
    assert [got[i]["component"] for i in range(len(texts))] == root.tolist()
    assert got[6]["fingerprint"] == got[8]["fingerprint"] == 0 and got[0]["component"] == got[1]["component"] == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_ball_links_reach_every_close_fingerprint(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(1 << 63, size=30, dtype=np.uint64)
    prints = np.unique(np.concatenate([prints] + [prints ^ (np.uint64(1) << rng.integers(64, size=30, dtype=np.uint64)) for _ in range(3)]))
    links = [simhash.link_bucket(prints, prefix, 4, radius) for prefix in range(16)]
    found = simhash.settle(len(prints), *(np.concatenate(x) for x in zip(*links)))
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= radius)
    assert found.tolist() == simhash.settle(len(prints), *near).tolist()


def test_one_document_of_each_group_stays(docs):
    twice = docs.union(docs.where("doc_id in (0, 5)"))
    kept = simhash.one_per_group(twice, simhash.near_duplicate_groups(twice))
    ids = [r["doc_id"] for r in kept.collect()]
    groups = {r["component"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert kept.columns == docs.columns and sorted(ids) == sorted(groups)


def test_repeats_match_byte_by_byte_search(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for row in repeats.without_repeats(docs).collect():
        text, keep = data[row["id"]], bytearray(b"\1" * len(data[row["id"]]))
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                keep[i:i + 200] = bytes(200)
        assert bytes(row["kept"]) == bytes(b for b, k in zip(text, keep) if k)
        assert len(row["removed"]) == len(re.findall(b"\0+", bytes(keep)))


def test_copies_add_no_windows_to_compare(spark):
    text = sentence(random.Random(3), 60)
    rows = repeats._text_rows(spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string"), "doc_id", "text")
    block = rows.groupBy().agg(F.min(F.struct("a", "b", "id", F.lit(10).alias("start"), F.lit(30).alias("windows"))).alias("at")) \
        .select(F.lit(1).alias("rank"), F.lit(2).alias("whole"), "at", F.array(F.lit(-5)).alias("ranges"))
    assert repeats.block_windows(rows, block).count() == 30


def test_near_copies_are_compared_by_groups_of_windows(spark, monkeypatch):
    rng, compared, cut = random.Random(8), [], repeats.block_windows
    words = sentence(rng, 150).split()
    # Near copies made up for the test: up to three words of one text are changed.
    data = [" ".join(f"other{i}" if j in changed else w for j, w in enumerate(words)).encode()
            for i in range(12) for changed in [rng.sample(range(150), 1 + i % 3)]]

    def counted(*args):
        compared.append(cut(*args))
        return compared[-1]

    monkeypatch.setattr(repeats, "block_windows", counted)
    docs = spark.createDataFrame([(i, d.decode()) for i, d in enumerate(data)], "doc_id long, text string")
    got = {r["id"]: r["kept"] for r in repeats.without_repeats(docs).collect()}
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for i, d in enumerate(data):
        repeated = {k for j in range(len(d) - 199) if seen[d[j:j + 200]] > 1 for k in range(j, j + 200)}
        assert bytes(got[i]) == bytes(b for k, b in enumerate(d) if k not in repeated)
    assert 0 < sum(df.count() for df in compared) < 1000


def test_measures_match_plain_python(docs, texts):
    for row in quality.text_measures(docs, keep=("doc_id",)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_outliers_of_a_group_are_dropped(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 60) + (" ###" * 30 if i % 50 == 0 else ""), "en", "a", 0, "", 0) for i in range(400)]
    kept = {r["id"]: r["kept"] for r in quality.adaptive_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[i] == (i % 50 != 0) for i in kept)


def test_repeats_and_short_words_are_judged_by_their_group(spark):
    rng = random.Random(4)
    passage = sentence(rng, 10)
    # Made up for the test: a quarter of the words repeated, a short line repeated between others, single letters.
    odd = [f"{passage} {sentence(rng, 60)} {passage}", "\n".join(f"{sentence(rng, 3)}\nRead more" for _ in range(20)),
           " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(80))]
    rows = [(i, t, "en", "a", 0, "", 0) for i, t in enumerate([*odd, *(sentence(rng, 60) for _ in range(300))])]
    found = quality.adaptive_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r["base_failed"] for r in found) and {r["id"] for r in found if not r["kept"]} == {0, 1, 2}


def test_toxic_words_are_learned_and_generalize():
    rng = random.Random(2)
    # Insults made up for the test; the held-out texts use another ending of the same stem.
    train = [(sentence(rng, 40) + (f" grumbleface{rng.choice('abc')}" * 3 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(*map(list, zip(*train)))
    score = model.scorer()
    assert score(sentence(rng, 40) + " grumblefacez grumblefacey grumblefacex") > 0.5 > score(sentence(rng, 40))
    assert 0 <= score(None) == score("") < 0.3
    assert toxicity.fit_toxicity(["a"], [1]).scorer()("a") == 0


def test_every_marking_word_counts_and_copies_count_once():
    rng = random.Random(6)
    # Insults and a copied text made up for the test.
    insults, copied = (["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(n)] for n in (120, 200))
    train = [(f"{sentence(rng, 30)} {' '.join(rng.sample(insults, 12)) if i % 2 else ''}", i % 2) for i in range(1000)]
    model = toxicity.fit_toxicity(*map(list, zip(*train, *[(" ".join(copied), 1)] * 250)))
    words = set(toxicity.words_of(model.toxic.decode()))
    assert words >= set(insults) and not words & set(copied)


def test_personal_data_spans_and_redaction(spark):
    # Addresses and numbers made up for the test.
    rows = ["mail a.b@c-d.org, now", "at 10.0.0.1 or 999.1.1.1", "card 4111 1111 1111 1111.", "call +1 (555) 010-9999 now", None, "", "😀 x@y.zz", "1" * 5000]
    docs = spark.createDataFrame([(i, t, "en", "a", 0, "", 0) for i, t in enumerate(rows)], SCHEMA)
    spans = {r["id"]: [(s["kind"], rows[r["id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in pii.scan(docs).collect()}
    assert spans == {0: [("email", "a.b@c-d.org")], 1: [("ip", "10.0.0.1")], 2: [("card", "4111 1111 1111 1111")],
                     3: [("phone", "+1 (555) 010-9999")], 4: [], 5: [], 6: [("email", "x@y.zz")], 7: []}
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert clean[0] == "mail <email>, now" and clean[4] is None and clean[6] == "😀 <email>"


def test_patterns_discover_mistyped_numbers(spark):
    # Card numbers made up for the test; the last fails its checksum.
    cards = ["4111111111111111", "5555555555554444", "4012888888881881", "4222222222222220", "4111111111111112"]
    docs = spark.createDataFrame([(i, f"pay with {c} today", "en", "a", 0, "", 0) for i, c in enumerate(cards)], SCHEMA)
    found = pii.discovered_spans(pii.scan(docs)).collect()
    assert [(s["kind"], s["start"]) for r in found for s in r["more"]] == [("card", 9)]


def test_patterns_discover_identifiers_of_several_words(spark):
    # Numbers and addresses made up for the test.
    known = [*(f"please call +1 (555) 010-99{i}0 tonight" for i in range(5)), *(f"then write jo{i}@mail.example tonight" for i in range(4))]
    unseen = ["please call 555 010 9999, tonight", "please call (555) 010 9998 tonight", "then write jane@localhost tonight"]
    plain = ["please call 12 people tonight", "we met in 2020 15 times", "write to @home"]
    texts = [*known, *unseen, *plain]
    docs = spark.createDataFrame([(i, t, "en", "a", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert [got[i] for i in range(9, 12)] == ["please call <phone>, tonight", "please call <phone> tonight", "then write <email> tonight"]
    assert [got[i] for i in range(12, 15)] == plain


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).toPandas()
    taken = rows.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (taken["taken"] - taken["target"]).abs().max() <= mixing.BLOCK_WORDS
    assert (rows["taken"] <= 3 * rows["size"]).all()
    again = mixing.mix_sources(docs).toPandas()
    assert rows.sort_values("id")["taken"].tolist() == again.sort_values("id")["taken"].tolist()


def test_sainte_lague_gives_seats_to_highest_quotients():
    rng = random.Random(3)
    for _ in range(50):
        votes, seats = [rng.random() * 100 for _ in range(5)], rng.randrange(30)
        held = [0] * 5
        for _ in range(seats):
            held[max(range(5), key=lambda i: votes[i] / (2 * held[i] + 1))] += 1
        assert mixing.sainte_lague(votes, seats) == held
    assert mixing.source_targets([10, 100], [1, 1], 110) == [30.0, 80.0]


def test_boundaries_waste_least_padding():
    from itertools import combinations
    counts = np.array([0, 5, 1, 0, 7, 2, 2, 9, 1])
    lengths = np.flatnonzero(counts)
    waste = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in enumerate(counts) if c)
    best = min(waste((*b, 8)) for k in range(3) for b in combinations(lengths[:-1].tolist(), k))
    assert waste(packing.best_boundaries(counts, 3)) == best


def test_batches_hold_every_piece_once(docs, texts):
    rows = packing.pack(docs, max_length=64, batch_tokens=256).toPandas()
    sizes = rows.groupby("id")["length"].sum()
    assert all(sizes[i] == len((t or "").encode().split()) for i, t in enumerate(texts))
    batched = rows[rows["length"] > 0]
    assert not batched.duplicated(["padded_length", "batch", "slot"]).any()
    assert (batched.groupby(["padded_length", "batch"])["padded_length"].sum() <= 256).all()


def test_rank_coding_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 3, 4], dtype=np.uint32)
    for n in range(len(ranks) + 1):
        assert token_files.unpack_ranks(*token_files.pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_pieces_are_encoded_once_and_as_in_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "CACHED_PIECES", 50)
    pieces, encoded = token_files.PieceIds(path), []
    add = pieces.add
    monkeypatch.setattr(pieces, "add", lambda new: (encoded.extend(new), add(new)))
    for i in range(20):
        pieces.encode([f"the river, the river. {' '.join(f'w{i}x{j}' for j in range(30))}"])
    assert encoded.count("river") == 1 and "river," not in encoded

    rng, plain = np.random.default_rng(5), Tokenizer.from_file(path)
    parts = np.array([" ", " ", "a", "it's", "né", "字", "7", ".", ",", "'", "?!", "#", "\n", "\u0301", "Q"])  # random text made up for the test
    texts = ["".join(rng.choice(parts, 12)) for _ in range(5000)]
    assert pieces.encode(texts) == [np.array(x.ids, dtype=pieces.dtype).tobytes() for x in plain.encode_batch(texts, add_special_tokens=False)]


def test_token_files_round_trip(docs, texts, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, str(tmp_path), path)
    start, encode = 0, Tokenizer.from_file(path).encode
    for row in token_files.read_token_digests(docs.sparkSession.newSession(), str(tmp_path)).orderBy("doc_id").collect():
        ids = np.array([*encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_CHARS", 10)
    pages = [(1, "u1", "é" * 25), (2, None, "é" * 25), (3, "u3", None), (3, "u3", None), (None, "u\n4", ""), (5, "u5", "x" * 10)]
    chunks = warc.chunked(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_archives(chunks, warc.plan_records(warc.digests(chunks)), str(tmp_path))
    got = Counter(tuple(r) for r in warc.read_archives(spark.newSession(), str(tmp_path)).collect())
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    assert got == Counter([(1, 50, digest("é" * 25), "response", None), (2, 50, digest("é" * 25), "revisit", 1), (3, 0, digest(""), "response", None),
                           (3, 0, digest(""), "revisit", 3), (None, 0, digest(""), "revisit", 3), (5, 10, digest("x" * 10), "response", None)])
    heads = [line for file in tmp_path.glob("*.warc.gz") for line in gzip.decompress(file.read_bytes()).split(b"\r\n")]
    ids, dates, named = ([x.split(b": ")[1] for x in heads if x.startswith(name)] for name in (b"WARC-Record-ID", b"WARC-Date", b"WARC-Refers-To:"))
    assert len(set(ids)) == len(ids) == len(dates) == len(pages) and set(named) <= set(ids)


def test_small_pages_are_stored_for_every_row(spark, tmp_path):
    chunks = warc.chunked(spark.createDataFrame([(1, "u", "ab"), (1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string"))
    warc.write_archives(chunks, warc.plan_records(warc.digests(chunks), least_bytes=3), str(tmp_path))
    assert sorted((r["page_id"], r["record_type"]) for r in warc.read_archives(spark, str(tmp_path)).collect()) == [(1, "response"), (1, "response"), (2, "response")]
    heads = [line for file in tmp_path.glob("*.warc.gz") for line in gzip.decompress(file.read_bytes()).split(b"\r\n")]
    assert len({x for x in heads if x.startswith(b"WARC-Record-ID")}) == 3


def test_fingerprints_follow_edits(docs, texts):
    rows = {r["doc_id"]: r for r in minhash.fingerprint_changes(docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        after, half = texts[(i + 1) % len(texts)] or "", len(text) // 2
        assert rows[i]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    assert rows[0]["near_next"] == 1 and rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[1]["near_next"] > 0.8


def test_edited_fingerprints_match_the_edited_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab é\n  ") for _ in range(rng.choice([0, 1, 5, 20, 60, 90, 200, 3000]))) for _ in range(400)]
    rows = {r["doc_id"]: r for r in minhash.fingerprint_changes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        edited = text[:len(text) - len(text) // 2] + texts[(i + 1) % len(texts)][:len(text) // 2]
        assert rows[i]["fingerprint"] == minhash.signature(text).tobytes().hex()
        assert rows[i]["edited_fingerprint"] == minhash.signature(edited).tobytes().hex()


def test_overlapping_ranges_hash_each_shingle_once(monkeypatch):
    hashes, seen, lowest = minhash.shingle_hashes(" ".join(map(str, range(3000)))), [], minhash.lowest
    monkeypatch.setattr(minhash, "lowest", lambda part: seen.append(len(part)) or lowest(part))
    ranges = [(0, len(hashes)), (0, 1500), (1, 2000), (1, -4)]
    found = minhash.lowest_in(hashes, ranges)
    assert sum(seen) == len(hashes)
    assert all(np.array_equal(low, lowest(hashes[a:max(b, 0)])) for low, (a, b) in zip(found, ranges))


def test_few_links_are_settled_without_rounds(spark, monkeypatch):
    links = spark.range(60, numPartitions=6).selectExpr("(id * 7) % 60 AS a", "(id * 7) % 60 + 1 AS b").where("a % 20 < 19").repartition(6)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for most in (corpus.LINKS_AT_ONCE, 3):
        monkeypatch.setattr(corpus, "LINKS_AT_ONCE", most)
        spark.sparkContext.setJobGroup(f"links-{most}", "components")
        found = {r["node"]: r["root"] for r in corpus.connected_components(links).collect()}
        jobs.append(len(tracker.getJobIdsForGroup(f"links-{most}")))
        assert found == {i: i - i % 20 for i in range(60)}
    assert jobs[0] < jobs[1]


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    def sets(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rng = random.Random(8)
    more = [" ".join(w if rng.random() > 0.01 else "edited" for w in texts[9].split()[:600]) for _ in range(30)]
    every = [*texts, *more]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(every)] + [(0, every[0]), (None, every[0])], "doc_id long, text string")
    grams = [sets(t) for t in every]
    near = [(i, j) for i, a in enumerate(grams) for j, b in enumerate(grams) if a == b or a and len(a & b) >= 0.8 * len(a | b)]
    want = simhash.settle(len(every), *np.array(near).T)
    got = [(r["id"], r["component"]) for r in minhash.near_duplicates(table).collect()]
    assert sorted(g for g in got if g[0] is not None) == list(enumerate(want.tolist())) and (None, 0) in got
    rows = Counter((r["doc_id"], r["component_id"]) for r in minhash.fingerprint_changes(table).collect())
    assert rows == Counter([*enumerate(want.tolist()), (0, 0), (None, 0)])


def test_near_duplicates_among_pages_of_one_template(spark):
    # Invented pages: any two have a likeness of 0.77, and each of the last 40 has one of 0.82 with a single other page.
    rng = random.Random(5)
    template = " ".join(f"menu{i}" for i in range(280))
    own = [[f"w{rng.randrange(10**9)}" for _ in range(42)] for _ in range(300)]
    own += [words[:10] + [f"v{rng.randrange(10**9)}" for _ in range(32)] for words in own[:40]]
    docs = spark.createDataFrame([(i, f"{template} {' '.join(words)}") for i, words in enumerate(own)], "doc_id long, text string")
    found = {r["id"]: r["component"] for r in minhash.near_duplicates(docs).collect()}
    assert found == {i: i if i < 300 else i - 300 for i in range(340)}


def test_empty_tables(spark, empty, tmp_path):
    assert simhash.near_duplicate_groups(empty).count() == repeats.without_repeats(empty).count() == 0
    assert quality.adaptive_quality(empty).count() == pii.redact(empty).count() == mixing.mixed_documents(empty).count() == 0
    assert packing.pack(empty).count() == minhash.fingerprint_changes(empty).count() == 0
