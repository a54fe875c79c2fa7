"""Token ids of a corpus in compressed binary files that can be read from any position.

Ids are unsigned 32-bit integers in the order of the documents. A file cuts them
into chunks of a fixed number of ids. A chunk's bytes are transposed, so that the
first bytes of all its ids come first, then the second bytes, and so on: the upper
planes are nearly constant, and each plane is compressed by itself with zstandard.
The end of a file says where every plane lies and which documents the file holds:

    planes of all chunks | document numbers, lengths | int64 table of chunks | sizes | MAGIC

Every task writes one file and reports it in the folder's ``manifest`` table. Only
files named there count, so a task that was lost and repeated leaves no wrong ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordshift.session import work_dir

MAGIC = b"IDPLANES"
CHUNK_IDS = 1 << 16
FILE_BYTES = 256 << 20  # text per file, at most
_LEAST_FILE_BYTES = 1 << 20
END_ID = 2

_TEXT_SLICE = 1 << 20
_KNOWN_WORDS = 600_000
_MANIFEST = "file long, path string, n_documents long, n_tokens long"


class TextEncoder:
    """Ids of texts as little-endian bytes; words met before are not encoded again.

    A byte-level tokenizer ends a token wherever white space follows other
    characters, and between a letter and a punctuation mark. Texts are therefore cut
    there, which changes no id, and the ids of each piece are remembered. Other
    tokenizers get whole texts.
    """

    def __init__(self, description: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(description)
        parts = json.loads(description)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            parts.get("normalizer") is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not any(re.search(r"\s|\w[,.;:!?]", token["content"]) or token["lstrip"] or token["rstrip"] for token in parts["added_tokens"]))
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        if self.by_word:
            self.marks = dict(zip(_MARKS, self._encode(list(_MARKS))))
            vocabulary = self.tokenizer.get_vocab()
            self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
            self.after_space[[number for token, number in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Every word with its ids after a space. Many are encoded as one text, which is faster, and told apart by their spaces."""
        plain = [word for word in words if " " not in word]
        alone = [word for word in words if " " in word]
        groups = [plain[i:i + _WORDS_AT_ONCE] for i in range(0, len(plain), _WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([" " + " ".join(group) for group in groups])):
            starts = (np.flatnonzero(self.after_space[np.frombuffer(ids, np.uint32)]) * 4).tolist()
            if len(starts) == len(group):
                yield from zip(group, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)])))
            else:
                alone += group
        yield from zip(alone, self._encode([" " + word for word in alone]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text."""
        if not self.by_word:
            return self._encode(texts)
        # Plain splitting is right unless a space follows other white space.
        words = [_WORD_END.split(text) if any(blank in text for blank in _WIDE_BLANKS) else text.split(" ") for text in texts]
        if len(self.known) > _KNOWN_WORDS:  # keep the words met lately
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        unknown = set().union(*[text[1:] for text in words]).difference(known)
        marked = [word for word in unknown if word[-1:] in self.marks and word[-2:-1].isalnum() and word[-2] < _LATIN_END]
        unknown = unknown.difference(marked).union({word[:-1] for word in marked}.difference(known))
        again = unknown.intersection(earlier)
        known.update(zip(again, map(earlier.__getitem__, again)))
        known.update(self._encode_words(list(unknown - again)))
        known.update([(word, known[word[:-1]] + self.marks[word[-1]]) for word in marked])
        firsts = self._encode([text[0] for text in words])
        return [first + b"".join(map(known.__getitem__, text[1:])) for first, text in zip(firsts, words)]

    def slices(self, text: str) -> Iterator[str]:
        """``text`` in pieces of about a million characters whose ids, joined, are the ids of the text."""
        start = 0
        while self.by_word and len(text) - start > _TEXT_SLICE:
            end = _WORD_END.search(text, start + _TEXT_SLICE)
            if end is None:
                break
            yield text[start:end.start()]
            start = end.start()
        yield text[start:]


_MARKS = ",.;:!?"
# Letters and digits before this character are the same in every version of Unicode.
_LATIN_END = "\u0250"
# How byte-level vocabularies write a space.
_SPACE = "\u0120"
_WORDS_AT_ONCE = 32
_WORD_END = re.compile(r"(?<=\S) ")
_WIDE_BLANKS = [chr(code) + " " for code in range(0x3001) if chr(code).isspace()]


@lru_cache(maxsize=1)
def _encoder(description: str) -> TextEncoder:
    """One encoder per Python worker, whose known words serve all its tasks."""
    return TextEncoder(description)


def to_planes(values: np.ndarray) -> list[bytes]:
    """The compressed byte planes of an array of integers, lowest bytes first."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(plane.tobytes()) for plane in np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)]


def from_planes(planes: list[bytes], dtype: str) -> np.ndarray:
    """The array that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    return np.ascontiguousarray(np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes], axis=1)).view(dtype).reshape(-1)


class TokenFileWriter:
    """Writes one file; ids are added document by document, in parts of any size."""

    def __init__(self, sink) -> None:
        self.sink, self.at = sink, 0
        self.waiting = bytearray()
        self.chunks: list[list[int]] = []
        self.doc_ids, self.lengths = array("q"), array("q")

    def start_document(self, doc_id: int) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(0)

    def add(self, ids: bytes) -> None:
        self.lengths[-1] += len(ids) // 4
        self.waiting += ids
        size = CHUNK_IDS * 4
        full = len(self.waiting) // size * size
        for start in range(0, full, size):
            self._write_chunk(self.waiting[start:start + size])
        if full:
            del self.waiting[:full]

    def _write(self, planes: list[bytes]) -> list[int]:
        for plane in planes:
            self.sink.write(plane)
            self.at += len(plane)
        return [len(plane) for plane in planes]

    def _write_chunk(self, ids: bytes) -> None:
        start = self.at
        self.chunks.append([start, *self._write(to_planes(np.frombuffer(ids, "<u4")))])

    def close(self) -> None:
        if self.waiting:
            self._write_chunk(self.waiting)
        start = self.at
        documents = [self._write(to_planes(np.frombuffer(column, "<i8"))) for column in (self.doc_ids, self.lengths)]
        table = np.array([value for chunk in self.chunks for value in chunk], "<i8").tobytes()
        self.sink.write(table)
        sizes = np.array([sum(self.lengths), len(self.doc_ids), start, *documents[0], *documents[1], len(table)], "<i8")
        self.sink.write(sizes.tobytes() + MAGIC)


class TokenFile:
    """Reads a file that ``TokenFileWriter`` wrote; only the chunks asked for are loaded."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.size() - len(MAGIC)
        sizes = np.frombuffer(self._read(end - 20 * 8, 20 * 8), "<i8")
        if self._read(end, len(MAGIC)) != MAGIC:
            raise ValueError("not a file of token ids, or cut off")
        self.n_tokens, self.n_documents, self._documents = (int(n) for n in sizes[:3])
        self._columns = sizes[3:11], sizes[11:19]
        self.chunks = np.frombuffer(self._read(end - 20 * 8 - int(sizes[19]), int(sizes[19])), "<i8").reshape(-1, 5)
        self._loaded = -1, np.empty(0, "<u4")

    def _read(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def _planes(self, start: int, sizes: np.ndarray, dtype: str) -> np.ndarray:
        ends = np.cumsum(sizes)
        data = self._read(start, int(ends[-1]))
        return from_planes([data[end - size:end] for end, size in zip(ends, sizes)], dtype)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and token counts of the documents, in order."""
        ids, lengths = self._columns
        return self._planes(self._documents, ids, "<i8"), self._planes(self._documents + int(ids.sum()), lengths, "<i8")

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids at positions ``start`` to ``stop`` of the file, chunk by chunk."""
        while start < stop:
            chunk = start // CHUNK_IDS
            if self._loaded[0] != chunk:
                self._loaded = chunk, self._planes(int(self.chunks[chunk, 0]), self.chunks[chunk, 1:], "<u4")
            first = chunk * CHUNK_IDS
            part = self._loaded[1][start - first:stop - first]
            yield part
            start += len(part)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Encode every text of ``docs`` and write the ids, by ascending ``doc_id``, to files in ``folder``.

    ``tokenizer`` is the path of a description that the tokenizers library reads;
    it is read here and sent to the tasks. ``end_id`` follows every document. A null text counts as empty, a
    null ``doc_id`` as the smallest integer; documents of equal number are ordered
    by their texts. Further columns are ignored. ``folder`` is new and shared by all executors.
    Files are written in parallel: there are as many as shuffle partitions, unless that makes
    them larger than ``file_bytes`` of text or smaller than a megabyte.
    """
    with open(tokenizer, encoding="utf-8") as source:
        description = source.read()
    end = array("I", [end_id]).tobytes()
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = max(-(-size // file_bytes), min(width, size // _LEAST_FILE_BYTES), 1)
    system, root = _file_system(folder)
    system.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(description), TaskContext.get()
        path = f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        system, inside = _file_system(path)
        with system.open_output_stream(inside) as sink:
            writer = TokenFileWriter(sink)
            for batch in batches:
                numbers = batch.column("doc_id").to_pylist()
                for start, stop, texts in _groups(batch.column("text")):
                    if stop - start > 1:
                        encoded = [[ids] for ids in encoder.encode(texts)]
                    else:
                        encoded = [(encoder.encode([part])[0] for part in encoder.slices(texts[0]))]
                    for doc_id, parts in zip(numbers[start:stop], encoded):
                        writer.start_document(doc_id)
                        for ids in parts:
                            writer.add(ids)
                        writer.add(end)
            writer.close()
        yield pa.RecordBatch.from_pylist([{
            "file": task.partitionId(), "path": path, "n_documents": len(writer.doc_ids), "n_tokens": sum(writer.lengths)}])

    rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def _groups(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    """Consecutive texts of about a million bytes together; a longer text comes alone."""
    sizes = np.diff(np.frombuffer(column.cast(pa.large_string()).buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1])
    start, total = 0, 0
    for stop, size in enumerate(sizes):
        if stop > start and total + size > _TEXT_SLICE:
            yield start, stop, column.slice(start, stop - start).to_pylist()
            start, total = stop, 0
        total += size
    if start < len(column):
        yield start, len(column), column.slice(start).to_pylist()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``, as read back from them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers).
    """
    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    # One row per file: the running total of their sizes needs no more than one task.
    files = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    count = max(1, files.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, inside = _file_system(path)
                with system.open_input_file(inside) as source:
                    yield from _checksums(TokenFile(source), start)

    return files.repartitionById(count, F.pmod("file", F.lit(count)).cast("int")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksums(file: TokenFile, before: int, batch_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    doc_ids, lengths = file.documents()
    stops = np.cumsum(lengths)
    starts = stops - lengths
    sums = np.zeros(len(doc_ids), np.int64)
    for i, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        checksum = 0
        for ids in file.ids(start, stop):
            checksum = zlib.crc32(ids, checksum)
        sums[i] = checksum
    for i in range(0, len(doc_ids), batch_rows):
        rows = slice(i, i + batch_rows)
        yield pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in (doc_ids, starts + before, lengths, sums)],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_ids(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of the ``documents`` table to files and read them back.

    ``tokenizer`` defaults to the byte-level tokenizer in the folder ``TOKENIZER_DIR``.
    """
    folder = work_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), folder,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder)
