"""Token ids of a corpus in compressed binary files, and back.

A token folder holds two Parquet tables.  ``codebook`` gives each id the length of its
canonical Huffman code, fitted to the counts of the whole corpus.  ``blocks`` holds one row
per run of documents in ascending doc_id order: the documents and their token counts, the
packed bits, and the bit offset of every 128th id, so each block is read on its own and many
ids at a time.  ``part`` and ``start`` place a block: ids before it in its part.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from lakeward.llm import arrays, huffman
from lakeward.session import cut_lineage, lake_table, small_batches, work_dir

END = 2
CACHED_WORDS = 1 << 19
WORDS_A_CALL = 1 << 10
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = np.isin(np.arange(256), np.r_[65:91, 97:123])
CASED = np.isin(np.arange(256), np.r_[ord("<"), 128:256])  # a word with one of these keeps its case
STOPS = np.isin(np.arange(256), list(b".,"))
IDS_SCHEMA = "part int, start long, doc_ids array<long>, counts array<long>, ids binary"
BLOCK_SCHEMA = "part int, start long, doc_ids array<long>, counts array<long>, checkpoints array<long>, bits binary"


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a chunk, with a full stop or comma after an ASCII letter at a word's end as a word of its own."""
    starts, ends, first = arrays.word_spans(data, offsets)
    closed = np.flatnonzero((ends - starts > 1) & STOPS[data[ends - 1]] & LETTERS[data[ends - 2]])
    stops = ends[closed] - 1
    ends[closed] -= 1
    starts = np.insert(starts, closed + 1, stops)
    return starts, np.insert(ends, closed + 1, stops + 1), first + np.searchsorted(closed, first)


def _lower_plain(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words with A-Z in lower case where that can't change their ids.

    A tokenizer looks for its added tokens, such as <|endoftext|>, and composes characters
    before it lower-cases, so words with "<" or non-ASCII characters stay as they are.
    """
    cased = np.append(0, np.cumsum(CASED[data]))[offsets]
    return np.where(np.repeat(cased[1:] == cased[:-1], np.diff(offsets)), LOWER[data], data)


def _letters_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray] | None]:
    """Ids of words of letters, parted by blanks alone, and their number per word; None where that can't tell them apart.

    A model with an end-of-word suffix closes each piece of text with one id that has it.  A word
    of letters has one piece at least, so as many such ids as words mean one piece a word.
    """
    suffix = tokenizer.model.end_of_word_suffix if isinstance(tokenizer.model, BPE) else None
    if not suffix or tokenizer.pre_tokenizer is None:
        return lambda words: None
    closing = np.zeros(1 << 16, bool)
    closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    # Normalising a string costs far less than normalising it inside of an encoding.
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = tokenizer.pre_tokenizer

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
        if not b"".join(words).decode().isalpha():
            return None
        text = b" ".join(words).decode()
        if tokenizer.normalizer is not None and not text.isascii():
            text = tokenizer.normalizer.normalize_str(text)
        ids = np.array(plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)
        ends = np.flatnonzero(closing[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else None

    return encode


def _word_kind(word: bytes) -> int:
    """Words of one kind are encoded together: ASCII letters, other letters, the rest, and those with "<"."""
    return 1 - word.isascii() if word.decode().isalpha() else 2 + (b"<" in word)


def _encode_words(tokenizer: Tokenizer, letters: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray] | None], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``words`` one after another, and their number per word.

    Words without "<" are encoded many at a time: those of letters by ``letters`` where it can,
    others parted by one of the tokenizer's added tokens.
    """
    mark, token = next(((i, t.content.encode()) for i, t in tokenizer.get_added_tokens_decoder().items() if t.content.startswith("<")), (None, None))
    ids, counts = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), WORDS_A_CALL):
        call = words[i:i + WORDS_A_CALL]
        if (quick := letters(call)) is not None:
            ids.append(quick[0])
            counts.append(quick[1])
            continue
        together = mark is not None and b"<" not in b"".join(call)
        texts = [token.join(call) + token] if together else call
        found = [np.array(e.ids, np.uint16) for e in tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        if together:
            ends = np.flatnonzero(found[0] == mark)
            counts.append(np.diff(ends, prepend=-1) - 1)
            found = [np.delete(found[0], ends)]
        else:
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.extend(found)
    return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def _word_encoder(model: str) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Ids of all words of a chunk and their number per document; each distinct word is encoded once.

    For a tokenizer that lower-cases, drops white space and splits letters from
    punctuation, a text's ids are those of its words one after another.
    """
    # Spark runs a task on every core already; threads of the tokenizer would only wait and hold memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    letters = _letters_encoder(tokenizer)
    known: dict[bytes, int] = {}
    ids, at = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def encode(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nonlocal ids, at
        if len(known) > CACHED_WORDS:
            known.clear()
            ids, at = ids[:0], at[:1]
        starts, ends, first = _pieces(data, offsets)
        text, at_word = arrays.gather(data, starts, ends - starts)
        words = arrays.binary_column(_lower_plain(text, at_word), at_word).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = np.fromiter(map(known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = sorted(np.flatnonzero(place < 0).tolist(), key=lambda i: _word_kind(distinct[i]))
        if new:
            added = [distinct[i] for i in new]
            found, counts = _encode_words(tokenizer, letters, added)
            first_new = len(at) - 1
            place[new] = np.arange(first_new, first_new + len(new))
            known.update(zip(added, range(first_new, first_new + len(new))))
            at = np.append(at, at[-1] + np.cumsum(counts))
            ids = np.append(ids, found)
        word = place[words.indices.to_numpy()]
        out, offset = arrays.gather(ids, at[word], at[word + 1] - at[word])
        return out, np.diff(offset[first])

    return encode


def _tokenize(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, part = 0, TaskContext.get().partitionId()
        for batch in arrays.chunks(batches, limit=1 << 20):
            ids, counts = _word_encoder(model)(*arrays.text_bytes(batch.column("text")))
            ids = np.insert(ids, np.cumsum(counts), END)
            yield _block(part, start, batch.column("doc_id").to_numpy(zero_copy_only=False), counts + 1, ids=ids.tobytes())
            start += len(ids)

    return run


def _block(part: int, start: int, docs: np.ndarray, counts: np.ndarray, **rest: np.ndarray | bytes) -> pa.RecordBatch:
    row = {"part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()), "doc_ids": pa.array([pa.array(docs, pa.int64(), from_pandas=True)], pa.list_(pa.int64())), "counts": pa.array([counts])}
    return pa.RecordBatch.from_pydict(row | {k: pa.array([v]) for k, v in rest.items()})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            total += np.bincount(np.frombuffer(ids.as_buffer(), np.uint16), minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _encode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.codes(lengths)
        for batch in batches:
            for part, start, docs, counts, ids in zip(*(batch.column(c) for c in ("part", "start", "doc_ids", "counts", "ids"))):
                bits, checkpoints = huffman.encode(np.frombuffer(ids.as_buffer(), np.uint16), lengths, code)
                yield _block(part.as_py(), start.as_py(), docs.values.to_numpy(zero_copy_only=False), counts.values.to_numpy(), checkpoints=checkpoints, bits=bits)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text, add the end id (2) after each, and write a token folder at ``path``.

    A null or empty text gives the end id alone.  Documents are written in ascending doc_id
    order, nulls first; rows that share a doc_id stay together.  Other columns are ignored.
    The tokenizer must have fewer than 65,536 ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    spark = docs.sparkSession
    small_batches(spark)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = cut_lineage(ordered.mapInArrow(_tokenize(model), IDS_SCHEMA), "ids")
    # One row per id of the vocabulary, however large the corpus.
    counts = ids.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    lengths = huffman.code_lengths(np.bincount(counts["id"], counts["n"]) if len(counts) else np.zeros(1))
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id int, length int").coalesce(1).write.parquet(f"{path}/codebook")
    ids.mapInArrow(_encode(lengths), BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def _decode(lengths: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, counts, checkpoints, bits = (batch.column(c)[row] for c in ("start", "doc_ids", "counts", "checkpoints", "bits"))
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                ids = huffman.decode(bits.as_py(), int(ends[-1]), checkpoints.values.to_numpy(), table)
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays([docs.values, pa.array(start.as_py() + ends - counts), pa.ListArray.from_arrays(offsets, pa.array(ids))], ["doc_id", "start", "ids"])

    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids of all documents before it) and ids."""
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.int64)
    for r in book:
        lengths[r.id] = r.length
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per part: the ids of all parts before it.
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("start", "doc_ids", "counts", "checkpoints", "bits").mapInArrow(_decode(lengths), "doc_id long, start long, ids array<int>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        at, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        crc = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` as a token folder, read it back, and describe each document's ids.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32 over the ids as
    little-endian unsigned 32-bit integers.
    """
    write_tokens(docs, path, tokenizer_file)
    return read_tokens(docs.sparkSession, path).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back; the tokenizer lies in $TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(lake_table(spark, root, "documents"), work_dir(spark, "tokens"), tokenizer)
