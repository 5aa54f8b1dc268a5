"""Token ids of a corpus in a compact table of bit-plane shuffled blocks.

Ids are cut into blocks of a fixed number.  A block's bytes are transposed, so
that the lowest bytes of all its ids come first, then the next ones; each such
plane compresses far better than the ids as they are.  A row of the table is a
segment: whole documents in ascending order of id, their blocks one after the
other in ``data``, and an index that says where each block's planes lie.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.pieces import PieceEncoder, byte_letters
from barsmith.llm.words import slices

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
LEVEL = 1

JOINED_WORDS = 1000
"""New words that the tokenizers library encodes in one call."""

SEGMENT = (
    "part int, start long, n_ids long, docs array<struct<doc_id: long, n_tokens: long>>, "
    "blocks array<struct<n_ids: int, planes: array<int>>>, data binary"
)

_ARROW = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.int32()))]))),
    ("data", pa.binary()),
])


def shuffle_ids(ids: np.ndarray) -> tuple[list[dict], bytes]:
    """Index and compressed planes of 32-bit ``ids``, block by block."""
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    index, data = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS]
        planes = [squeeze(plane.tobytes()) for plane in block.astype("<u4").view(np.uint8).reshape(-1, 4).T]
        index.append({"n_ids": len(block), "planes": [len(p) for p in planes]})
        data += planes
    return index, b"".join(data)


def unshuffle_ids(index: list[dict], data: bytes) -> np.ndarray:
    """The ids that ``shuffle_ids`` was given."""
    expand, at, out = zstandard.ZstdDecompressor().decompress, 0, [np.zeros(0, "<u4")]
    for block in index:
        planes = np.empty((block["n_ids"], 4), np.uint8)
        for k, size in enumerate(block["planes"]):
            planes[:, k] = np.frombuffer(expand(data[at : at + size]), np.uint8)
            at += size
        out.append(planes.view("<u4").ravel())
    return np.concatenate(out)


_APART = 255
"""A byte that UTF-8 never has; between words it keeps them apart."""


def _library_words(tokenizer: Tokenizer, definition: str) -> Callable[[list[str]], list[bytes]]:
    """Encode words with the tokenizers library, many in one call where its vocabulary has a token to put between them."""
    spec, letters = json.loads(definition), {byte: letter for letter, byte in byte_letters().items()}
    model, split, apart = spec["model"], spec.get("pre_tokenizer") or {}, letters[_APART]
    byte_level = model["type"] == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not spec.get("normalizer")
    if not byte_level or model.get("ignore_merges") or apart not in model["vocab"] or any(apart in "".join(merge) for merge in model["merges"]):
        return lambda words: [np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words]
    merge, end = Tokenizer(tokenizer.model), model["vocab"][apart]

    def encode(words: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(words), JOINED_WORDS):
            joined = b"".join([word.encode() + b"\xff" for word in words[at : at + JOINED_WORDS]])
            (encoded,) = merge.encode_batch_fast([joined.decode("latin-1").translate(letters)], add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            stops, data = (4 * np.flatnonzero(ids == end)).tolist(), ids.tobytes()
            found += [data[start:stop] for start, stop in zip([0, *[stop + 4 for stop in stops]], stops)]
        return found

    return encode


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """An encoder of the tokenizers library behind a cache, built once in each Python process."""
    if definition not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        _ENCODERS[definition] = PieceEncoder(_library_words(tokenizer, definition), special)
    return _ENCODERS[definition]


def write_token_files(documents: DataFrame, vocabulary_path: str, end_id: int, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending order of ``doc_id``.

    Rows that repeat a ``doc_id`` are all written, in the order of their
    texts.  Null texts count as empty: they hold the end id alone.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = _encoder(shared.value), TaskContext.get().partitionId(), 0
        names: list[int] = []
        texts: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            index, data = shuffle_ids(np.frombuffer(b"".join(texts), "<u4"))
            docs = [{"doc_id": name, "n_tokens": len(ids) // 4} for name, ids in zip(names, texts, strict=True)]
            row = {"part": part, "start": start, "n_ids": held, "docs": docs, "blocks": index, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in slices(batches):
            for name, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text").to_pylist()), strict=True):
                names.append(name)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    start, held, names, texts = start + held, 0, [], []
        if names:
            yield segment()

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document, computed from the stored ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian 32-bit integers.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unshuffle_ids(row["blocks"], row["data"])
                sizes = np.array([d["n_tokens"] for d in row["docs"]], np.int64)
                stops = np.cumsum(sizes)
                sums = [zlib.crc32(ids[stop - size : stop].tobytes()) for size, stop in zip(sizes, stops, strict=True)]
                columns = [
                    pa.array([row["part"]] * len(sums), pa.int32()), pa.array([d["doc_id"] for d in row["docs"]], pa.int64()),
                    pa.array(row["start"] + stops - sizes), pa.array(sizes), pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    # One row for each writing task, so a window over all of them stays small.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rows = stored.mapInArrow(documents, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
