"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and compressing them together prevents random access. A dictionary trained
on serialized id arrays provides the shared context, so reading a document takes one seek and one small frame. Layout:

- ``dictionary.zstd``
- ``shards/<task>-<part>.bin``: ``MAGIC``, the dictionary's SHA-256, then one frame of little-endian ids per document.
  Documents are sorted by id within each shard, and across shards in file name order.
- ``index/``: Parquet, with each document's shard, byte offset and length, token count and token offset in the shard
- ``shard_starts/``: Parquet, with each shard's number and global token offset
- ``manifest.json``, written last: the dictionary and tokenizer hashes, the token id dtype and the end-of-document id
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.documents import (
    configure_text_udfs,
    row_key,
    text_or_empty,
    text_slices,
)
from millrace.llm.encoders import TokenizerFile, encoder_for
from millrace.operators.tasks import map_records
from millrace.sources import paths
from millrace.sources.stores import Location, resolve_location
from millrace.workspace import store

MAGIC = b"MRTOKEN1"
DICTIONARY_BYTES = 1 << 16
COMPRESSION_LEVEL = 3

# The dictionary is trained only on documents up to this size, since short documents are the ones that need it.
SHORT_TEXT_BYTES = 8192

_PLACEMENT_SCHEMA = "shard string, byte_offset bigint, byte_length bigint, n_tokens bigint, before bigint"


class ShardLimits(NamedTuple):
    """Shard rollover thresholds. A new shard starts after the document that reaches either limit."""

    documents: int = 100_000
    size_bytes: int = 512 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store. ``id_type`` is a NumPy dtype."""

    tokenizer: str
    tokenizer_sha256: str
    dictionary_sha256: str
    id_type: str
    end_id: int

    @property
    def shard_header(self) -> bytes:
        """The header bytes at the start of every shard."""
        return MAGIC + bytes.fromhex(self.dictionary_sha256)


@dataclass(frozen=True)
class _Serializer:
    file: TokenizerFile
    id_type: str
    end_id: int

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's serialized token ids, followed by ``end_id``."""
        terminator = np.array(self.end_id, self.id_type).tobytes()
        for row_slice in text_slices(texts):
            ids, bounds = encoder_for(self.file).encode(texts[row_slice])
            ids = ids.astype(self.id_type)
            yield from (
                ids[start:stop].tobytes() + terminator
                for start, stop in pairwise(bounds.tolist())
            )


def _shard_key(shard: str) -> str:
    return f"shards/{shard}.bin"


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


class TokenStore:
    """Reader for a completed token store. Verifies the dictionary's hash against the manifest on open."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)
        self.manifest = Manifest(
            **json.loads(paths.read_file(spark, f"{self.folder}/manifest.json"))
        )
        self.dictionary = paths.read_file(spark, f"{self.folder}/dictionary.zstd")
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(
                f"The dictionary in {folder} is not the one that its documents were compressed with."
            )

    def index(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and the frame location of each document."""
        entries, starts = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("index", "shard_starts")
        )
        return entries.join(starts, "shard").selectExpr(
            "doc_id",
            "shard_start + before AS start",
            "n_tokens",
            "shard",
            "shard_no",
            "byte_offset",
            "byte_length",
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (little-endian uint32 token ids packed into one binary value).

        Only frames whose ``index`` row matches ``where`` are read. A corrupt frame fails checksum validation.
        """
        folder = resolve_location(self.spark, self.folder)
        manifest = self.manifest
        dictionary = self.dictionary

        def read_frames(entries: Iterator[dict]) -> Iterator[tuple]:
            storage = folder.open()
            decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
            for shard, shard_entries in groupby(entries, itemgetter("shard")):
                with storage.files.open_input_file(
                    storage.path(_shard_key(shard))
                ) as shard_file:
                    if (
                        shard_file.read(len(manifest.shard_header))
                        != manifest.shard_header
                    ):
                        raise ValueError(
                            f"Shard {shard} of {folder.root} was written with another dictionary."
                        )
                    for entry in shard_entries:
                        raw = decompressor.decompress(
                            shard_file.read_at(
                                entry["byte_length"], entry["byte_offset"]
                            )
                        )
                        ids = np.frombuffer(raw, manifest.id_type).astype("<u4")
                        yield entry["doc_id"], entry["start"], ids.tobytes()

        # The index is tiny compared to the frames, so its size must not determine the partition count.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        selected = self.index().where(where)
        entries = selected.repartitionById(
            n_partitions, "shard_no"
        ).sortWithinPartitions("shard_no", "byte_offset")
        id_type = entries.schema["doc_id"].dataType.simpleString()
        return map_records(
            entries, read_frames, f"doc_id {id_type}, start bigint, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sample_documents: int = 1000,
    limits: ShardLimits = ShardLimits(),
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write the documents to a new folder in ascending id order.

    Each text is stored as one frame regardless of length; a null or empty text is stored as just ``end_id``. Duplicate
    rows are preserved, rows that share an id are ordered by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces an empty store.

    The dictionary is trained on at most ``sample_documents`` short texts. Shard writes are atomic, and a retried task
    writes identical bytes. ``limits`` cap shard size and task memory without affecting results.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    folder = paths.qualify_path(spark, folder)
    if paths.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists. A token store is written to a new folder."
        )
    configure_text_udfs(spark)
    id_type = (
        "<u2"
        if max(encoder_for(tokenizer_file).id_limit - 1, end_id) < 1 << 16
        else "<u4"
    )
    serialize = _Serializer(tokenizer_file, id_type, end_id)
    dictionary = _train_dictionary(docs, serialize, sample_documents)
    hashes = (
        hashlib.sha256(content).hexdigest()
        for content in (tokenizer_file.content, dictionary)
    )
    manifest = Manifest(tokenizer_file.name, *hashes, id_type, end_id)
    paths.write_new_file(spark, f"{folder}/dictionary.zstd", dictionary)

    # Identical rows have no relative order, so a heavily duplicated row can be split across shards by source partition.
    keyed = docs.select(
        row_key(docs).alias("key"),
        F.spark_partition_id().alias("origin"),
        text_or_empty(),
    )
    ordered = (
        keyed.repartitionByRange("key", "origin")
        .sortWithinPartitions("key")
        .select("key.doc_id", "text")
    )
    schema = StructType.fromDDL(
        f"doc_id {ordered.schema['doc_id'].dataType.simpleString()}, {_PLACEMENT_SCHEMA}"
    )
    writer = _ShardWriter(
        resolve_location(spark, folder),
        manifest,
        dictionary,
        serialize,
        limits,
        to_arrow_schema(schema),
    )
    entries = store(ordered.mapInArrow(writer, schema), f"{folder}/index")
    store(_shard_starts(entries), f"{folder}/shard_starts")
    paths.write_new_file(
        spark,
        f"{folder}/manifest.json",
        json.dumps(asdict(manifest), indent=2).encode(),
    )
    return TokenStore(spark, folder)


def _shard_starts(entries: DataFrame) -> DataFrame:
    shards = entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    window = Window.orderBy("shard")
    start = F.sum("size").over(window) - F.col("size")
    return shards.select(
        "shard",
        F.row_number().over(window).alias("shard_no"),
        start.alias("shard_start"),
    )


def _train_dictionary(
    docs: DataFrame, serialize: _Serializer, sample_documents: int
) -> bytes:
    """Train a dictionary on sampled short texts, falling back to the raw samples if there is too little data."""
    modulus = max(math.ceil(docs.count() / sample_documents), 1)
    row_hash = F.xxhash64("doc_id", "text")
    sampled = docs.where(
        F.octet_length("text").between(1, SHORT_TEXT_BYTES)
        & (F.pmod(row_hash, F.lit(modulus)) == 0)
    )
    texts = (
        sampled.select(text_or_empty())
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(sample_documents)
    )
    samples = list(serialize(texts.toArrow()["text"].combine_chunks()))
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class _ShardWriter:
    """Streams a partition's documents into shards, buffering the index of only one shard at a time."""

    folder: Location
    manifest: Manifest
    dictionary: bytes
    serialize: _Serializer
    limits: ShardLimits
    index_schema: pa.Schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = self.folder.open()
        frames = self._frames(batches)
        partition_id = TaskContext.get().partitionId()
        for part, first_frame in enumerate(frames):
            shard, entries = f"{partition_id:07d}-{part:07d}", []
            storage.write(
                _shard_key(shard),
                self._fill(shard, chain([first_frame], frames), entries),
            )
            yield pa.record_batch(
                [list(column) for column in zip(*entries)], schema=self.index_schema
            )

    def _frames(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each document's id, token count and compressed token ids."""
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, _load_dictionary(self.dictionary), write_checksum=True
        )
        bytes_per_id = np.dtype(self.manifest.id_type).itemsize
        for batch in batches:
            for raw, doc_id in zip(
                self.serialize(batch["text"]), batch["doc_id"].to_pylist(), strict=True
            ):
                yield doc_id, len(raw) // bytes_per_id, compressor.compress(raw)

    def _fill(
        self, shard: str, frames: Iterator[tuple], entries: list[tuple]
    ) -> Iterator[bytes]:
        """Yield one shard's bytes, consuming frames until it is full and appending their index rows to ``entries``."""
        yield self.manifest.shard_header
        byte_offset = len(self.manifest.shard_header)
        token_offset = 0
        for doc_id, n_tokens, frame in frames:
            yield frame
            entries.append(
                (doc_id, shard, byte_offset, len(frame), n_tokens, token_offset)
            )
            byte_offset = byte_offset + len(frame)
            token_offset = token_offset + n_tokens
            if (
                len(entries) >= self.limits.documents
                or byte_offset >= self.limits.size_bytes
            ):
                return
