"""Every corpus operator against a brute-force version, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from lakeward.llm import contamination, exact, languages, passages, simhash, substrings, suffixes, tokens, toxicity
from lakeward.llm.cuckoo import DigestIndex
from lakeward.session import BATCH_BYTES, work_dir

SCHEMA = "text string, doc_id long, key string, start int, source string, lang string, size double"


def _texts():
    rng = random.Random(3)
    vocabulary = ["Élan", "a", "the", "x" * 40, "don't", "42", "naïve,", "end.", "日本語"] + ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, long = say(70), say(9000)
    near = say(400)
    return [None, "", "  \t\n ", "one two", "same same", "same same", shared, say(30) + " " + shared + "\n" + say(40), shared + " " + say(10),
            long, long, near, near.replace(" the ", " a ", 1), "a " * 300, "-" * 700, "a\x0bb c", say(200) + "\r\n" + shared, "THE A " * 20, *(say(k) for k in range(1, 40))]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    ids = random.Random(5).sample(range(-5, 1000), len(texts))
    return [(t, i, "k", 1, [None, "b", "a", "ü"][n % 4], None, 0.5) for n, (t, i) in enumerate(zip(texts, ids))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows, empty):
    first, want = {}, {}
    for text, doc, *_ in sorted(rows, key=lambda r: r[1]):
        words = _words(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
        keep = [True] * len(words)
        for i in range(len(words) - 49):
            if first[tuple(words[i:i + 50])] < doc:
                keep[i:i + 50] = [False] * 50
        want[doc] = (len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k))
    for crowd in (passages.CROWD, 0):
        assert {r[0]: tuple(r[1:]) for r in passages.remove_repeated_passages(docs, crowd=crowd).collect()} == want
    assert sum(v[1] for v in want.values()) > 9000
    assert passages.remove_repeated_passages(empty).collect() == []


def test_texts_around_a_common_passage_are_dealt_out(spark):
    rng = random.Random(1)
    say = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(30))
    passage = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{say()} {passage} {say()}") for i in range(20000)], "doc_id long, text string")
    sizes = passages.window_runs(docs).where("length(hashes) > 0").groupBy("key").count()
    assert sizes.agg({"count": "max"}).first()[0] <= passages.CROWD


def test_repeated_substrings(docs, rows, empty):
    seen, want = set(), {}
    for text, doc, *_ in sorted(rows, key=lambda r: r[1]):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[doc] = (len(data), sum(cut), len(re.findall(b"\1+", cut)), bytes(b for b, c in zip(data, cut) if not c))
    for crowd in (substrings.CROWD, 1):
        assert {r[0]: (*r[1:4], bytes(r[4])) for r in substrings.remove_repeated_substrings(docs, crowd=crowd).collect()} == want
    assert substrings.remove_repeated_substrings(empty).collect() == []


def test_texts_around_a_common_line_are_dealt_out(spark):
    rng = random.Random(1)
    say = lambda: "".join(rng.choices("abcdefgh ", k=90))
    docs = spark.createDataFrame([(i, f"{say()} one line that all of these documents share, long enough to hold most anchors of the text near it {say()}") for i in range(5000)], "doc_id long, text string")
    sizes = substrings.shared_stretches(docs).where("length(text) > 0").groupBy("key").count()
    assert sizes.agg({"count": "max"}).first()[0] <= substrings.CROWD


def test_repeated_rows_keep_their_text(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "x" + text), (2, "x" + text)], "doc_id long, text string")
    for parts in (1, 4):
        kept = substrings.remove_repeated_substrings(docs.repartition(parts)).collect()
        assert sorted((r.doc_id, bytes(r.kept)) for r in kept) == [(1, text.encode())] * 2 + [(2, b"x")] * 2


@pytest.mark.parametrize("size,letters", [(1, 1), (2, 1), (60, 2), (400, 2), (2000, 4), (3000, 256)])
def test_suffix_array(size, letters):
    text = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
    text[size // 2:] = text[:size - size // 2]
    data = text.tobytes()
    assert suffixes.suffix_array(text, size + 1).tolist() == sorted(range(size), key=lambda i: data[i:])


def test_near_duplicates(docs, rows, empty):
    prints = {}
    for text, doc, *_ in rows:
        words = _words(_lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {d: (prints[d], group[d]) for d in prints}
    assert simhash.near_duplicate_groups(empty).collect() == []


def test_one_row_of_each_group_of_near_copies_stays(spark):
    texts = ["a clean text without an id", "one text twice under one id", "copies with and without an id", "copies without any id"]
    ids = [[None], [4, 4], [None, 9, 7], [None, None]]
    docs = spark.createDataFrame([(i, t) for t, group in zip(texts, ids) for i in group], "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, [None, 4, 7, None]))


def test_large_posting_is_connected_without_all_pairs():
    rng = np.random.default_rng(2)
    prints = np.unique(np.uint64(77) ^ (np.uint64(1) << rng.integers(0, 32, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 32, 300).astype(np.uint64)))
    links = [np.concatenate(x) for x in zip(*simhash._connect(prints, np.arange(len(prints)), 4))]
    assert len(prints) > 100 and len(links[0]) == len(prints) - 1 and set(links[1]) | {0} == set(range(len(prints)))


def test_exact_duplicates(docs, rows, empty):
    groups = {}
    for text, doc, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    want = {d: (max(g), len(g), d == max(g), _sha(t.encode())) for t, g in groups.items() for d in g}
    assert {r[0]: tuple(r[1:]) for r in exact.exact_duplicates(docs).collect()} == want
    assert exact.exact_duplicates(empty).collect() == []


def test_digest_index_finds_live_digests_only():
    digests = np.random.default_rng(0).integers(0, 1 << 63, (6000, 4)).astype(np.uint64)
    index = DigestIndex(2)
    for at in range(0, 6000, 1500):
        index.insert(digests[at:at + 1500])
    assert (index.find(digests) == np.arange(6000)).all()
    index.delete(np.arange(0, 6000, 2))
    found = index.find(digests)
    assert (found[::2] == -1).all() and (found[1::2] == np.arange(1, 6000, 2)).all()


def test_contamination(spark, docs, rows, empty, monkeypatch):
    texts = [r[0] for r in rows]
    items = [(1, texts[6]), (2, "One TWO"), (10, None), (11, "?!"), (12, "never seen anywhere"), (3, " ".join((texts[9] or "").split()[50:64])), (3, texts[20])]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        words = re.findall(pattern, _lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    want = {}
    for text, doc, *_ in rows:
        words, hit, found = re.findall(pattern, _lower(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        want[doc] = (len(words), len(hit), len(found), sorted(found), 0 < len(words) <= 20 * len(hit))
    table = spark.createDataFrame(items, "item_id long, text string")
    for part, size in ((contamination.PART, contamination.BROADCAST_BYTES), (5, 0)):
        monkeypatch.setattr(contamination, "PART", part)
        assert {r[0]: tuple(r[1:]) for r in contamination.contamination(docs, table, broadcast_bytes=size).collect()} == want
    assert contamination.contamination(empty, table).collect() == []
    assert {r.n_hit for r in contamination.contamination(docs, table.limit(0)).collect()} == {0}


def test_contamination_without_doc_ids(spark, tmp_path):
    item, clean = "which river is the longest of all", "a clean text"
    docs = spark.createDataFrame([(None, item), (None, clean), (3, item), (3, clean)], "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = contamination.contamination(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet")).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.contaminated) for r in found) == [(0, 0, False), (0, 7, True), (3, 0, False), (3, 7, True)]
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, clean), (3, clean)]


def test_contamination_of_a_very_long_text(spark):
    docs = spark.createDataFrame([(0, "a " * 2000000)], "doc_id long, text string")
    found = contamination.contamination(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).first()
    assert (found.n_words, found.n_hit, found.n_items, found.contaminated) == (2000000, 2000000, 1, True)


def test_pipeline_with_clashing_columns(spark, tmp_path):
    # Texts made up for this test: clean ones, copies, insults and one benchmark item.
    rng = random.Random(2)
    say = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    insult, item = "you vile stupid fool " * 10, "which river is the longest of all rivers in the world and why so"
    texts = [say() for _ in range(30)]
    texts += [texts[0], insult, insult + "again", item, None, ""]
    names = ["toxicity", "row_key", "copies", "turn", "mixed_id", "col", "toxicity_", "a.b"]
    rows = [(i, t, "en", "web", *[i] * len(names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` long" for n in names))
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame([(i, int("vile" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    found = kept.collect()
    assert all(set(r[4:]) == {r.doc_id} for r in found)
    # Null and empty texts have the same fingerprint, so one of them stays.
    assert {r.doc_id for r in found} == {*range(30), 34}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*range(30), 34}


def test_token_files_keep_case_that_changes_ids(spark):
    # Texts made up for this test: end marks in both cases, and letters followed by combining marks.
    texts = ["a <|ENDOFTEXT|> b", "a<|endoftext|>b", "J\u030c H\u0331, T\u0308.", "THE End. <B>Ok</B>", "\u00c9LAN, ELAN,"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = tokens.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), work_dir(spark, "test-tokens"), file)
    ids = [np.array(Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids + [2], "<u4") for t in texts]
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in found.collect()} == {i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_words_of_letters_are_encoded_together():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    together = tokens._letters_encoder(tokenizer)
    words = ["the", "unlikelihood", "Straße", "ÉTÉ", "ΣΟΦΟΣ", "한국어", "日本語", "ﬁn", "x", "qzxvjk"]
    ids, counts = together([w.encode() for w in words])
    alone = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert ids.tolist() == sum(alone, []) and counts.tolist() == [len(x) for x in alone]
    # In lower case this capital is a letter and a mark, so its word has more than one piece.
    assert together(["aİb".encode(), b"the"]) is None and together([b"the", b"end."]) is None


def test_long_texts_reach_python_in_small_batches(spark):
    spark.conf.unset(BATCH_BYTES)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('made up ', 1000) AS text")
    simhash.fingerprints(docs)
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 5 << 20


def test_token_files_round_trip(spark, docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(file), 0, {}
    for text, doc, *_ in sorted(rows, key=lambda r: r[1]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want[doc] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in tokens.token_digests(docs, work_dir(spark, "test-tokens"), file).collect()} == want
    assert tokens.token_digests(empty, work_dir(spark, "test-tokens"), file).collect() == []


def test_classifiers_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = languages.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    scored = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.score for r in scored if r.toxic == x] for x in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.8


def test_unseen_words_are_not_toxic():
    # Texts made up for this test.
    clean, texts = ["a calm day", "green hills"] * 10, ["a calm day", "words nobody has labelled", "hills"]
    for toxic in ([], ["you vile fool"]):
        judge = toxicity.train(clean + toxic, [0] * len(clean) + [1] * len(toxic), [None] * (len(clean) + len(toxic)))
        assert all((judge.scores(*part) < 0.5).all() for part in toxicity._joined(texts))


def test_classifiers_on_odd_rows(docs, empty):
    model = languages.train(["der die und", "the and of", None, "le la les"] * 5, ["de", "en", "en", "fr"] * 5)
    got = {r.doc_id: r for r in languages.predict_languages(docs, model).collect()}
    assert len(got) == docs.count() and all((r.lang_pred == "und") == (r.score == 0) for r in got.values())
    assert languages.predict_languages(empty, model).collect() == []
    assert {r.lang_pred for r in languages.predict_languages(docs, languages.train([], [])).collect()} == {"und"}
    judge = toxicity.train(["you vile fool", "a calm day", None, ""] * 5, [1, 0, 0, 0] * 5, ["en", None, "en", None] * 5)
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, judge).collect())
    assert toxicity.drop_toxic(docs, judge).columns == docs.columns
    assert toxicity.score_toxicity(empty, toxicity.train([], [], [])).collect() == []
