"""Token ids in flat binary files, ordered by document id, with 64-bit offsets.

Each part holds one range of document ids in two files of little-endian integers without headers:

* ``<part>.bin``: all ids one after another, 16 bits each where the vocabulary allows it, else 32;
* ``<part>.idx``: the n document ids, then n + 1 offsets, 64 bits each, counted in ids from the part's start.

A part's base, the ids in all parts before it, is a prefix sum over the parts. Readers map the files into memory
where they are local. Every attempt of a task writes files of its own name, and only the names that finished
attempts return are listed, so a repeated task does no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidecast.llm.bpe import PieceIds, default_tokenizer_path
from tidecast.llm.words import BYTE_SYMBOLS, Vocabulary

# Pieces of text whose ids a Python worker keeps: about 130 MB.
KEPT_PIECES = 600_000
# Stands for a null document id in the index.
NO_ID = -(1 << 63)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> Callable[[str], bytes]:
    """This worker's function from a text to its packed 32-bit ids, each new word encoded by the tokenizers library."""
    vocabulary = Vocabulary(path)
    tokenize = Tokenizer.from_file(path).model.tokenize
    packed = [i.to_bytes(4, "little") for i in range(len(vocabulary.tokens()))]

    def encode(word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return b"".join([packed[token.id] for token in tokenize(word)])

    return PieceIds(vocabulary, encode, KEPT_PIECES).encode_text


def _open_store(root: str) -> tuple[fs.FileSystem, str]:
    # Hadoop has names of its own for some stores.
    for own, name in (("s3a://", "s3://"), ("s3n://", "s3://"), ("abfss://", "abfs://")):
        if root.startswith(own):
            root = name + root[len(own):]
    return fs.FileSystem.from_uri(root) if "://" in root or root.startswith("file:") else (fs.LocalFileSystem(), root)


def write_token_files(docs: DataFrame, root: str, end_id: int, vocabulary_size: int, id_col: str = "doc_id",
                      text_col: str = "text", path: str | None = None) -> DataFrame:
    """Encode texts, end each with ``end_id`` and write them to ``root`` in ascending order of their ids.

    Returns one row per part: ``part``, ``file``, ``n_docs``, ``n_ids`` and ``base``, the ids in all parts before.
    Null ids come first, repeated ids stay next to each other. An empty table has no parts.
    """
    kind = "<u2" if max(vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    end = np.array([end_id], dtype=kind).tobytes()

    where = path or default_tokenizer_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(where)
        store, folder = _open_store(root)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        doc_ids, sizes = [], []
        with store.open_output_stream(f"{folder}/{name}.bin") as out:
            for batch in batches:
                for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                    packed = np.frombuffer(encode(text.as_py() or ""), dtype="<u4")
                    out.write(packed.astype(kind).tobytes() + end)
                    doc_ids.append(NO_ID if doc_id is None else doc_id)
                    sizes.append(len(packed) + 1)
        with store.open_output_stream(f"{folder}/{name}.idx") as out:
            out.write(np.array([*doc_ids, 0, *accumulate(sizes)], dtype="<i8").tobytes())
        if sizes:
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": len(sizes), "n_ids": sum(sizes)}])

    # Texts are dealt out by id before they are encoded, so each is encoded once and written where it is encoded.
    ranged = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    parts = f"{root}/parts"
    ranged.sortWithinPartitions("id").mapInArrow(write, "part long, file string, n_docs long, n_ids long").write.parquet(parts)
    spark = docs.sparkSession
    # One row per part, so the list stays short.
    listed = sorted(tuple(r) for r in spark.read.parquet(parts).collect())
    bases = accumulate((r[3] for r in listed), initial=0)
    rows = [(*r, base) for r, base in zip(listed, bases)]
    return spark.createDataFrame(rows, "part long, file string, n_docs long, n_ids long, base long")


def open_part(root: str, file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One part's token ids, document ids and offsets, mapped into memory where the files are local."""
    store, folder = _open_store(root)

    def load(name: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(name, dtype=np.uint8, mode="r")
        with store.open_input_file(name) as source:
            return np.frombuffer(source.read(), dtype=np.uint8)

    index = load(f"{folder}/{file}.idx").view("<i8")
    n = len(index) // 2
    data = load(f"{folder}/{file}.bin")
    width = len(data) // int(index[-1])
    return data.view(f"<u{width}"), index[:n], index[n:]


def read_token_files(root: str, parts: DataFrame) -> DataFrame:
    """One row per document from the files: ``id``, ``start`` over all parts, ``n_ids`` and ``ids_crc32``.

    ``ids_crc32`` is the checksum of the document's ids as unsigned 32-bit little-endian integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, doc_ids, offsets = open_part(root, row["file"])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[:-1] + row["base"]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                    ["id", "start", "n_ids", "ids_crc32"])

    n_parts = max(1, parts.count())
    return parts.repartition(n_parts).mapInArrow(read, "id long, start long, n_ids long, ids_crc32 long")
