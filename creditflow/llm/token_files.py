"""Token files: tokenised documents as Parquet with one list column of token ids.

The ids are dictionary encoded (a vocabulary fits into one dictionary page), so an id
takes as many bits as the file's vocabulary needs.  Rows are sorted by document id, row
groups are small and pages carry an index, so a reader fetches some documents, or only
their lengths, without the other tokens.
"""

from __future__ import annotations

import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FORMAT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
CACHED = 400_000  # pieces of text whose ids a worker remembers, twice
LONGEST = 64  # bytes of a piece worth remembering
# Byte-level models name a byte by its Latin-1 character if that is visible, others by the characters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = "".join(chr(0x100 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
# White space in UTF-8, and a word: a line end or none, letters after a space or none, the rest from an ASCII sign or digit on.
_SPACE = rb"[\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
_WORD = re.compile(r"(\n?)( ?([^\W\d_]+))([!-@\[-`{-~].*)?", re.DOTALL)
_CUT = b"\xff"  # never part of UTF-8
_encoders: dict[str, Encoder] = {}


class Encoder(dict):
    """Ids of texts from a byte-level BPE tokenizer file of the tokenizers library.

    Such a tokenizer never joins white space to what stands before it, nor a letter to a sign or digit
    after it.  Texts are cut there, and each different piece is encoded once: this dictionary holds the ids
    of pieces seen before, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.before.get(piece) or self.new(piece)
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def new(self, piece: bytes) -> bytes:
        if not piece.removeprefix(b" ").isalpha():  # true of ASCII letters only
            text = piece.decode()
            word = _WORD.fullmatch(text)
            if not word or not word[3].isalpha():
                return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            if word[1] or word[4]:
                return b"".join([self[part.encode()] for part in word.group(1, 2, 4) if part])
        # No rule of such a tokenizer cuts letters, so its model takes them directly.
        return array("I", [t.id for t in self.model.tokenize(charmap_decode(piece, "strict", _BYTE_NAMES)[0])]).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; a null counts as empty, and bytes that are not UTF-8 raise an error."""
        texts.validate(full=True)
        cut = texts.cast(pa.binary()).fill_null(b"")
        for space in (b" ", b"\n"):
            cut = pc.replace_substring(cut, space, _CUT + space)
        # A run of white space stays whole, as its length matters.
        pieces = pc.split_pattern(pc.replace_substring_regex(cut, b"(" + _SPACE + b")" + _CUT, rb"\1"), _CUT)
        coded = pieces.values.dictionary_encode()
        ids = [self[piece] for piece in coded.dictionary.to_numpy(zero_copy_only=False)]
        if len(self) > CACHED:
            self.before = dict(self)
            self.clear()
        found = id_lists(ids).take(coded.indices)
        return pa.ListArray.from_arrays(found.offsets.take(pieces.offsets), found.values)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """Ids in bytes as an array of lists."""
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; its memory lasts over tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenise ``docs`` and write ``doc_id``, ``part``, ``n_tokens`` and ``tokens`` to ``folder``.

    Files (``part`` 0, 1, ...) are in ascending order of ``doc_id``, and so are the rows in them.
    ``end_id`` closes every document; a null text has that id alone.  Rows that repeat an id are
    written one after the other; rows without an id come first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                ids = encoder(tokenizer).encode(part["text"])
                ends = ids.offsets.to_numpy()
                offsets = ends + np.arange(len(ends), dtype=np.int32)
                values = pa.array(np.insert(ids.values.to_numpy(), ends[1:], end_id))
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "part": part["part"], "n_tokens": pa.array(np.diff(offsets)),
                    "tokens": pa.ListArray.from_arrays(pa.array(offsets), values)})

    kind = dict(docs.dtypes)[doc_id]
    (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, f"doc_id {kind}, part int, n_tokens int, tokens array<int>")
        .write.options(**FORMAT).parquet(folder)
    )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            raw, offsets = memoryview(lists.values.to_numpy().astype("<u4")).cast("B"), lists.offsets.to_numpy() * 4
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "part": batch["part"],
                "n_tokens": pa.array((np.diff(offsets) // 4).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())})

    files = spark.read.parquet(folder)
    kind = dict(files.dtypes)["doc_id"]
    # One row per file, so one task holds them all.
    files_before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(files_before), F.lit(0)).alias("offset")))
    rows_before = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        files.select("doc_id", "part", "tokens")
        .mapInArrow(checksums, f"doc_id {kind}, part int, n_tokens long, ids_crc32 long")
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(rows_before), F.lit(0)))
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
