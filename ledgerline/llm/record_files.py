"""Write token sequences as length-delimited binary records with a separate offset index.

Each shard ``part-NNNNN.rec`` holds one record per document, framed as

    length of the payload      unsigned 64 bits
    masked crc32 of the length unsigned 32 bits
    payload                    document id (signed 64 bits, or all ones' minimum
                               for NULL), then the token ids, 16 or 32 bits each
    masked crc32 of the payload unsigned 32 bits

all little-endian. ``part-NNNNN.idx`` holds, for each record, its byte offset
and its token count (unsigned 64 bits each), so a reader can open records in any
order. The mask rotates the checksum by 15 bits and adds a constant, so that
data which holds checksums of itself is still checked soundly.

Shards follow each other in ascending document id (NULL first; rows of equal id
in any order), and so do the records inside. Each task writes its own shard
under a name of its attempt and renames it when complete, so a lost executor
leaves no half-written shard. NULL and empty texts give a record with the end
token only. An empty table gives no shards.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.vocabulary import WordEncoder, load_tokenizer, read_vocabulary, tokenizer_path
from ledgerline.session import read_table, scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 2

_MASK_ADD = 0xA282EAD8
_NULL_ID = -(2**63)
_HEAD = struct.Struct("<QI")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_ADD) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, checksum of the length, payload, checksum of the payload."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, masked_crc(length).to_bytes(4, "little"), payload, masked_crc(payload).to_bytes(4, "little")))


def unframe(file, offset: int) -> bytes:
    """The payload of the record at ``offset``; raises ``ValueError`` if it is damaged."""
    file.seek(offset)
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or masked_crc(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError(f"damaged record length at byte {offset}")
    payload = file.read(_HEAD.unpack(head)[0])
    if file.read(4) != masked_crc(payload).to_bytes(4, "little"):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    """Encodes with the tokenizers library, each distinct word once per worker."""
    tokenizer = load_tokenizer(vocabulary)
    merge = tokenizer.model.tokenize
    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def encode_words(words: list[str]) -> list[bytes]:
        return [b"".join([packed[t.id] for t in merge(w)]) for w in words]

    return WordEncoder(vocabulary, encode_words)


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, vocabulary: str, end_id: int, width: int
) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    shard = f"part-{TaskContext.get().partitionId():05d}"
    attempt = f"{path}/_attempt-{uuid.uuid4().hex}"
    encoder, end = _encoder(vocabulary), np.array([end_id], f"<u{width}").tobytes()
    offsets: list[int] = []
    counts: list[int] = []
    at = 0
    file = None
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for start in range(0, len(ids), 64):
            some = ["" if t is None else t for t in texts.slice(start, 64).to_pylist()]
            for doc_id, coded in zip(ids[start : start + 64], encoder.encode(some), strict=True):
                tokens = np.frombuffer(coded, "<u4").astype(f"<u{width}").tobytes() + end
                record = frame(struct.pack("<q", _NULL_ID if doc_id is None else doc_id) + tokens)
                file = file or store.open_output_stream(f"{attempt}.rec")
                file.write(record)
                offsets.append(at)
                counts.append(len(tokens) // width)
                at += len(record)
    if file is None:
        return
    file.close()
    with store.open_output_stream(f"{attempt}.idx") as index:
        index.write(np.array([offsets, counts], "<u8").T.tobytes())
    for kind in ("rec", "idx"):
        store.move(f"{attempt}.{kind}", f"{path}/{shard}.{kind}")
    yield pa.RecordBatch.from_pydict({"shard": [shard], "n_records": [len(offsets)], "n_tokens": [sum(counts)]})


def write_records(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` as record shards below ``folder`` (a URI that all executors reach).

    Returns one row per shard, already written: ``shard, n_records, n_tokens``.
    Ids take 16 bits where the vocabulary allows it.
    """
    spark = docs.sparkSession
    width = 2 if max(load_tokenizer(vocabulary).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    shards = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        lambda batches: _write_shard(batches, folder, vocabulary, end_id, width),
        "shard string, n_records long, n_tokens long",
    )
    listing = f"{folder}/shards.parquet"
    shards.write.parquet(listing)
    return spark.read.parquet(listing).withColumn("width", F.lit(width))


def _read_shard(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            width, start = row["width"], row["start"]
            with store.open_input_stream(f"{path}/{row['shard']}.idx") as index:
                entries = np.frombuffer(index.read(), "<u8").reshape(-1, 2)
            with store.open_input_file(f"{path}/{row['shard']}.rec") as file:
                for at in range(0, len(entries), 256):
                    out = []
                    for offset, count in entries[at : at + 256].tolist():
                        payload = unframe(file, offset)
                        doc_id = struct.unpack_from("<q", payload)[0]
                        tokens = np.frombuffer(payload, f"<u{width}", offset=8).astype("<u4")
                        out.append((None if doc_id == _NULL_ID else doc_id, start, count, tokens.tobytes()))
                        start += count
                    columns = list(zip(*out, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        names=["doc_id", "start", "n_tokens", "token_bytes"],
                    )


def read_records(shards: DataFrame, folder: str) -> DataFrame:
    """Read record shards back, checking every checksum.

    ``shards`` is what ``write_records`` returned. One row per record: ``doc_id``,
    ``start`` (tokens of all records before it), ``n_tokens`` and ``token_bytes``
    (little-endian unsigned 32-bit ids).
    """
    # One row per shard: the running total is over the list of files, not over records.
    number = F.regexp_extract("shard", r"(\d+)$", 1).cast("long")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("number", number)
    placed = placed.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # A given number of tasks, as Spark would fold so short a list into one.
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "number").mapInArrow(
        lambda batches: _read_shard(batches, folder),
        "doc_id long, start long, n_tokens long, token_bytes binary",
    )


def document_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and digest each one."""
    vocabulary = read_vocabulary(tokenizer_path(VOCABULARY))
    folder = scratch_path(spark, "token-records")
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    shards = write_records(read_table(spark, tables_dir, "documents"), folder, vocabulary, END_ID)
    return read_records(shards, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )
