"""Token ids in files of independent zstandard frames with a seek table at the end.

A file holds one frame for each document, then two skippable frames, which decoders pass over:
the document ids (signed 64-bit) with the width of a token id in bytes, and the seek table of zstandard's seekable format (compressed
size, size and checksum of each frame). So a reader opens the end of a file and then fetches
and checks only the documents it wants, and any zstandard tool can unpack the whole. Ids are
little-endian, in 16 bits if the vocabulary allows, else in 32.
"""

from __future__ import annotations

import string
import struct
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from areal.llm.storage import worker_address, written

SEEK_MAGIC = 0x8F92EAB1
IDS_FRAME, SEEK_FRAME = 0x184D2A50, 0x184D2A5E
#: Descriptor byte of the seek table: frames have checksums.
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
#: Made-up text with many kinds of white space: encoded word by word it shows whether a tokenizer joins across spaces.
SPACED = "Ab cd  Ef\n\ngh.\t3 x's ! é\r\n(a) "
#: Words whose ids a worker remembers.
REMEMBERED = 1_200_000


class Letters(dict):
    """How a tokenizer's model sees each letter: a table for `str.translate`.

    A letter that does not simply join its neighbours stands as a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        word = f"a{chr(code)}a"
        pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(word)) if self.normalizer and self.splitter else []
        piece = pieces[0][0] if len(pieces) == 1 else ""
        self[code] = piece[1:-1] if piece[:1] == piece[-1:] == "a" and len(piece) > 2 else " "
        return self[code]


class Endings(dict):
    """Whether a tokenizer parts each character from punctuation that follows it.

    Some letters turn into a letter and a mark, and the mark joins the punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, last: str) -> bool:
        pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(f"{last}.")) if self.normalizer and self.splitter else []
        self[last] = last.isalnum() and len(pieces) > 1 and pieces[-1][0] == "."
        return self[last]


class WordIds(dict):
    """The bytes of each word's ids, worked out when a word is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, Letters(tokenizer)
        self.endings = Endings(tokenizer)
        self.code = "H" if tokenizer.get_vocab_size() <= 2**16 else "I"
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        piece = text.translate(self.letters) if text.isalpha() and is_normalized("NFC", text) else " "
        core = text.rstrip(string.punctuation)
        if " " not in piece:
            ids = array(self.code, [t.id for t in self.model.tokenize(piece)]).tobytes()
        elif core != text and core and self.endings[core[-1]] and not any(x in text for x in self.special):
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        else:
            ids = array(self.code, self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts as the tokenizer does, at a fraction of the time if it ignores white space.

    Then each distinct word between ASCII white space is encoded once, apart from the punctuation
    that ends it, and remembered. Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known = WordIds(self.tokenizer)
        self.kind = np.dtype(self.known.code)
        self.special = [x.encode() for x in self.known.special]
        self.folds = self.known[b"A"] == self.known[b"a"]
        self.by_word = self._whole(SPACED) == b"".join(self._whole(x) for x in SPACED.split())

    def _whole(self, text: str) -> bytes:
        return array(self.known.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text.decode())
        folded = text.lower() if self.folds else text
        if not any(x in folded for x in self.special):
            text = folded
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pack(documents: Iterable[tuple[int, bytes]], width: int, write: Callable[[bytes], object]) -> int:
    """Write documents (id and the bytes of its token ids, `width` for each) as one file; returns how many there were."""
    compressor = zstandard.ZstdCompressor(level=3)
    ids, entries = [], []
    for doc_id, content in documents:
        frame = compressor.compress(content)
        write(frame)
        ids.append(doc_id)
        entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
    held, table = np.array(ids, "<i8").tobytes() + bytes([width]), np.array(entries, ENTRY).tobytes()
    write(struct.pack("<II", IDS_FRAME, len(held)) + held)
    write(struct.pack("<II", SEEK_FRAME, len(table) + FOOTER.size) + table + FOOTER.pack(len(ids), HAS_CHECKSUMS, SEEK_MAGIC))
    return len(ids)


class TokenFile:
    """Reads documents out of one file; `source` can seek and read."""

    def __init__(self, source, size: int):
        self.source = source
        source.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEK_MAGIC:
            raise ValueError("the file has no seek table")
        table = count * ENTRY.itemsize
        source.seek(size - FOOTER.size - table - 8 - 8 * count - 1)
        self.doc_ids = np.frombuffer(source.read(8 * count), "<i8")
        self.kind = f"<u{source.read(1)[0]}"
        source.seek(size - FOOTER.size - table)
        self.entries = np.frombuffer(source.read(table), ENTRY)
        self.offsets = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]

    def tokens(self, place: int) -> np.ndarray:
        """The ids of the file's document at a place, checked against its checksum."""
        packed, size, checksum = (int(x) for x in self.entries[place])
        self.source.seek(int(self.offsets[place]))
        content = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size) if size else b""
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return np.frombuffer(content, self.kind)


def write_token_files(records: DataFrame, doc_id: Column, text: Column, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text, end it with `end_id` and write all documents in ascending order of id.

    Each task writes one file under a name of its own, so a task that runs twice does no harm:
    the returned table lists the files that count. Columns: part (long, in the documents'
    order), path, n_docs, n_tokens. Null texts count as empty; an id that repeats is stored as
    often as it occurs; rows without an id come first, as the lowest id there is. A very long
    text is one frame. An empty table has no files.
    """
    lowest = F.lit(-(2**63)).cast("long")
    rows = records.select(F.coalesce(doc_id.cast("long"), lowest).alias("doc_id"), F.coalesce(text.cast("binary"), F.lit(b"")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        part = TaskContext.get().partitionId()
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        total = 0

        def encoded() -> Iterator[tuple[int, bytes]]:
            nonlocal total
            for batch in [first], batches:
                for ids, texts in ((b.column(0), b.column(1)) for b in batch):
                    for one, content in zip(ids, texts, strict=True):
                        tokens = encoder.encode(content.as_py()) + end
                        total += len(tokens) // encoder.kind.itemsize
                        yield one.as_py(), tokens

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"part-{part:06d}-{uuid4().hex}.zst"
        with store.open_output_stream(f"{base}/{path}", compression=None) as out:
            count = pack(encoded(), encoder.kind.itemsize, out.write)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{path}"], "n_docs": [count], "n_tokens": [total]})

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(run, "part long, path string, n_docs long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the files of `write_token_files` back: doc_id, start, n_tokens and ids_crc32 of each document.

    `start` counts the ids of all documents before it, and the checksum is of 32-bit ids.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part", "path")) - F.col("n_tokens")
    placed = files.select("path", before.alias("before")).repartition(max(1, files.count()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p.as_py(), s.as_py()) for b in batches for p, s in zip(*b.columns, strict=True)):
            store, base = fs.FileSystem.from_uri(path)
            with store.open_input_file(base) as source:
                file = TokenFile(source, source.size())
                counts, sums = [], []
                for place in range(len(file.doc_ids)):
                    ids = file.tokens(place)
                    counts.append(len(ids))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            starts = start + np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.doc_ids), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(records: DataFrame) -> str:
    """A new folder for token files."""
    return worker_address(records.sparkSession, "tokens")
