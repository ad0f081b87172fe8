"""Token ids of a corpus in binary files, for training jobs that read documents in any order.

Each file holds the documents of one range of keys, in order:

- one zstandard frame for each document: its ids as little-endian unsigned 32-bit integers, with a checksum;
- a skippable frame with the documents' keys (an Arrow stream);
- the seek table of the zstandard seekable format: both sizes and the checksum of every frame.

Any zstandard tool can thus unpack a file, and a reader finds a document's frame from the end of the
file and unpacks nothing else. The table ``files.parquet`` beside the files lists those that count: a
file that a lost or repeated task left behind is not in it.
"""

from __future__ import annotations

import struct
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from viewpulse.llm.texts import text_slices
from viewpulse.llm.token_counts import PRE_TOKEN, UNUSUAL, spelled

# Characters of words remembered by one Python worker; the memory starts again when it is full.
REMEMBERED_CHARACTERS = 3_000_000
SKIPPABLE = 0x184D2A5E  # magic number of the seek table's frame; the keys have one of their own
KEYS = 0x184D2A5D
SEEKABLE = 0x8F92EAB1  # last four bytes of a file
CHECKSUMS = 1 << 7  # flag: each entry of the seek table has a checksum
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
READ_BYTES = 8 << 20  # neighbouring frames are read together up to this size


class KnownWords(dict[str, bytes]):
    """Ids of words under a lower-casing vocabulary, encoded when they are first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        self.characters = 0

    def __missing__(self, word: str) -> bytes:
        parts = PRE_TOKEN.findall(word)
        if len(parts) == 1:
            # Printable ASCII characters are spelled as they are.
            ids = array("I", [t.id for t in self.tokenize(word if word.isascii() and word.isprintable() else spelled(word))]).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, parts))
        self[word] = ids
        self.characters += len(word)
        return ids

    def text(self, text: str) -> bytes:
        if self.characters > REMEMBERED_CHARACTERS:
            self.clear()
            self.characters = 0
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=2)
def word_encoder(definition: str, end: int | None) -> Callable[[str], bytes]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    words, last = KnownWords(tokenizer), b"" if end is None else struct.pack("<I", end)

    def encode(text: str) -> bytes:
        # Most texts are ASCII, where only separators are unusual.
        if "<|" in text or (any(c in text for c in "\x1c\x1d\x1e\x1f") if text.isascii() else UNUSUAL.search(text)):
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + last
        return words.text(text) + last

    return encode


def text_encoder(tokenizer_file: str, end: int | None = None) -> Callable[[], Callable[[str], bytes]]:
    """Makes, once in each task, a function from a text to its ids as little-endian unsigned 32-bit integers,
    without begin or added tokens, and with ``end`` after them if given. The Spark driver alone reads the file."""
    return partial(word_encoder, Path(tokenizer_file).read_text(), end)


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_frames(batches: Iterator[pa.RecordBatch], encode: Callable[[str], bytes], out: pa.NativeFile) -> tuple[int, int]:
    """Write (key, text) rows as one file; returns the numbers of documents and ids."""
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    entries, keys = [], []
    for batch in batches:
        keys.append(batch.select([0]))
        for texts in text_slices(batch.column(1)):
            ids = [encode(t or "") for t in texts]
            frames = [pack(i) for i in ids]
            out.write(b"".join(frames))
            # A frame ends with the checksum of its content.
            entries.append(np.array([(len(f), len(i), int.from_bytes(f[-4:], "little")) for f, i in zip(frames, ids)], ENTRY))
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, keys[0].schema) as writer:
        for part in keys:
            writer.write_batch(part)
    table = np.concatenate(entries)
    out.write(skippable(KEYS, stream.getvalue().to_pybytes()))
    out.write(skippable(SKIPPABLE, table.tobytes() + FOOTER.pack(len(table), CHECKSUMS, SEEKABLE)))
    return len(table), int(table["size"].sum(dtype="u8")) // 4


def write_token_files(documents: DataFrame, folder: str, encoder: Callable[[], Callable[[str], bytes]], key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write all documents in ascending order of their keys.

    ``folder`` must be new and on storage that all executors reach through pyarrow (a path or URI). A null
    text is empty. Null keys come first, and rows with equal keys follow the hash of their texts; many such
    rows are dealt over several files.
    """
    order = ["key", "tie", "row"]
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"), F.monotonically_increasing_id().alias("row"))
    texts = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = filter(len, batches)
        if (first := next(filled, None)) is None:
            return
        name = f"{uuid.uuid4().hex}.ids.zst"
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            n_documents, n_ids = write_frames(chain([first], filled), encoder(), out)
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "name": name, "n_documents": n_documents, "n_ids": n_ids}])

    texts.mapInArrow(write, "part bigint, name string, n_documents bigint, n_ids bigint").write.parquet(f"{folder}/files.parquet")


def file_index(spark: SparkSession, folder: str, key_type: str = "bigint") -> DataFrame:
    """One row per stored document: key, start (ids of all documents before it), n_tokens, and the place
    of its frame (path, offset, packed). Reads the ends of the files only, one task for each file."""
    files = spark.read.parquet(f"{folder}/files.parquet")
    # One row per file, so that a single task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("part", "name")) - F.col("n_ids")
    placed = files.select(F.concat(F.lit(f"{folder}/"), "name").alias("path"), before.alias("start")).repartition(max(files.count(), 1))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, table = read_tables(row["path"])
                offsets, sizes = (np.cumsum(table[c], dtype="i8") - table[c] for c in ("packed", "size"))
                at = 0
                for part in keys:
                    here = slice(at, at := at + part.num_rows)
                    columns = [part.column(0), row["start"] + sizes[here] // 4, table["size"][here].astype("i8") // 4, [row["path"]] * part.num_rows, offsets[here], table["packed"][here].astype("i8")]
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "start", "n_tokens", "path", "offset", "packed"])

    return placed.mapInArrow(entries, f"key {key_type}, start bigint, n_tokens bigint, path string, offset bigint, packed bigint")


def read_tables(path: str) -> tuple[list[pa.RecordBatch], np.ndarray]:
    """The keys and the seek table at the end of a file."""
    store, place = pyarrow.fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        size = file.size()
        n, flags, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} does not end with a seek table with checksums")
        start = size - FOOTER.size - n * ENTRY.itemsize
        table = np.frombuffer(file.read_at(n * ENTRY.itemsize, start), ENTRY)
        frames = int(table["packed"].sum(dtype="u8"))
        keys = file.read_at(start - 8 - frames - 8, frames + 8)
    return list(pa.ipc.open_stream(keys)), table


def read_ids(entries: DataFrame) -> DataFrame:
    """Add ``ids`` to rows of the index, however they were selected. Only the frames of these documents
    are read and unpacked; neighbours are read together. A damaged frame raises an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, path, file = zstandard.ZstdDecompressor().decompress, None, None
        for batch in filter(len, batches):
            paths, offsets, packed = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("path", "offset", "packed"))
            ends, chunk = offsets + packed, np.cumsum(packed) // READ_BYTES
            apart = (paths[1:] != paths[:-1]) | (offsets[1:] != ends[:-1]) | (chunk[1:] != chunk[:-1])
            bounds = [0, *(np.flatnonzero(apart) + 1).tolist(), len(paths)]
            for a, b in zip(bounds, bounds[1:]):
                if paths[a] != path:
                    path = paths[a]
                    store, place = pyarrow.fs.FileSystem.from_uri(path)
                    file = store.open_input_file(place)
                data = memoryview(file.read_at(int(ends[b - 1] - offsets[a]), int(offsets[a])))
                ids = [unpack(data[x:y]) for x, y in zip((offsets[a:b] - offsets[a]).tolist(), (ends[a:b] - offsets[a]).tolist())]
                yield batch.slice(a, b - a).append_column("ids", pa.array(ids, pa.binary()))

    return entries.mapInArrow(read, StructType([*entries.schema, StructField("ids", BinaryType())]))
