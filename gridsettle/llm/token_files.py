"""Token ids in compressed files that can be read one document at a time.

A file is a row of independent zstandard frames, one per document, followed
by a frame with the documents' ids and by a seek table in the public
"seekable" layout (a skippable frame with the compressed size, the plain size
and a checksum of every frame).  A reader looks up a document in the table and
decompresses only its frame.  Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsettle.llm.common import documents, stored
from gridsettle.sinks.lake import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
REMEMBERED = 1_000_000
#: Marks that never share a token with a letter or digit before them.
MARKS = b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_DOC_ID = -(2**63)
MANIFEST = "path string, first_id long, first_key long, n_docs long, n_ids long"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def known_case(text: bytes) -> bytes:
    """``text`` in lower case, so that fewer words have to be known.

    The tokenizer composes accents with their letters before it ignores case, so
    texts with accents of their own (U+0300 to U+036F) stay as they are.
    """
    return text if b"\xcc" in text or b"\xcd" in text else text.lower()


class _Words(dict):
    """Ids of each word as bytes, up to a bound of remembered words.

    White space ends every token, so words encode alike wherever they stand.
    Marks at a word's end are tokens of their own.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def learn(self, texts: list[bytes]) -> None:
        """Encodes all words that are new in some texts at once, which is faster than one by one."""
        words = set(b" ".join(texts).split())
        new = [w for w in {w.rstrip(MARKS) for w in words if len(w) <= 64} if w not in self]
        if len(self) + len(new) > REMEMBERED:
            self.clear()
        for word, encoding in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            self[word] = np.array(encoding.ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(MARKS)
        if core and len(core) < len(word) and core.decode()[-1].isalnum():
            ids = self[core] + self[word[len(core):]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def write_file(where: str, frames: Iterable[tuple[int, bytes]]) -> int:
    """Writes (doc_id, ids) pairs to a new file; returns how many bytes of ids it holds."""
    system, path = fs.FileSystem.from_uri(where)
    packer, table, doc_ids, total = zstandard.ZstdCompressor(level=1), [], [], 0
    system.create_dir(os.path.dirname(path), recursive=True)
    with system.open_output_stream(path, compression=None) as out:

        def add(plain: bytes) -> None:
            packed = packer.compress(plain)
            table.append(struct.pack("<III", len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            out.write(packed)

        for doc_id, ids in frames:
            add(ids)
            doc_ids.append(doc_id)
            total += len(ids)
        add(np.array(doc_ids, "<i8").tobytes())
        out.write(struct.pack("<II", SKIPPABLE_MAGIC, 12 * len(table) + 9))
        out.write(b"".join(table))
        out.write(struct.pack("<IBI", len(table), WITH_CHECKSUMS, SEEKABLE_MAGIC))
    return total


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, where: str):
        system, path = fs.FileSystem.from_uri(where)
        self.source = system.open_input_file(path)
        size = self.source.size()
        count, flags, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"no seek table: {where}")
        table = np.frombuffer(self.source.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(count, 3)
        self.packed, self.plain, self.checksums = table.T
        self.starts = np.cumsum(np.concatenate([[0], self.packed[:-1]]).astype(np.int64))
        self.unpacker = zstandard.ZstdDecompressor()
        self.doc_ids = np.frombuffer(self.frame(count - 1), "<i8")

    def frame(self, k: int) -> bytes:
        plain = self.unpacker.decompress(self.source.read_at(int(self.packed[k]), int(self.starts[k])), max_output_size=int(self.plain[k]))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checksums[k]:
            raise ValueError(f"checksum of frame {k} differs")
        return plain

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self.source.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes all documents into files under ``folder``, in ascending doc_id order across and within files.

    Returns one row per file.  Null ids come first, equal ids are ordered by a
    hash of their text, null and empty texts hold only the end id.  A task that
    runs again writes a file of a new name, and only the returned ones count.
    """
    path = tokenizer or tokenizer_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, first, count = _words(path), np.array([END_ID], "<u4").tobytes(), [], 0

        def frames() -> Iterator[tuple[int, bytes]]:
            nonlocal count
            for batch in batches:
                ids, keys, texts = (c.to_pylist() for c in batch.columns)
                texts = [known_case(t or b"") for t in texts]
                words.learn(texts)
                for doc_id, key, text in zip(ids, keys, texts):
                    first[:] = first or [doc_id, key]
                    count += 1
                    yield NO_DOC_ID if doc_id is None else doc_id, b"".join(map(words.__getitem__, text.split())) + end

        where = f"{folder}/tokens-{uuid.uuid4().hex}.zst"
        total = write_file(where, frames())
        if count:
            yield pa.RecordBatch.from_pydict(
                {"path": [where], "first_id": pa.array([first[0]], pa.int64()), "first_key": [first[1]], "n_docs": [count], "n_ids": [total // 4]})

    text = F.col("text").cast("binary")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), text.alias("text"))
        .repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    )
    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document from the files that ``write_token_files`` returned: doc_id, start, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, start in zip(*(c.to_pylist() for c in batch.columns)):
                with TokenFile(where) as tokens:
                    lengths = tokens.plain[:-1].astype(np.int64) // 4
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(tokens.doc_ids, mask=tokens.doc_ids == NO_DOC_ID),
                        "start": start + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": pa.array([zlib.crc32(tokens.frame(k)) for k in range(len(lengths))], pa.int64()),
                    })

    # One row per file: a window without a key is fine over so few.
    before = Window.orderBy(F.asc_nulls_first("first_id"), "first_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartitionByRange(max(files.count(), 1), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files and describes each document as read back from them."""
    return read_token_files(write_token_files(documents(spark, tables), run_folder(spark, "tokens")))
