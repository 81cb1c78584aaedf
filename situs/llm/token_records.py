"""Token ids of documents as files of length-delimited binary records.

A record file holds one record per document:

    length of the data       8 bytes, little-endian
    masked CRC-32 of those   4 bytes
    data                     document id (8 bytes, signed), bytes per token id
                             (1 byte), then the token ids, all little-endian
    masked CRC-32 of data    4 bytes

The mask rotates a checksum right by 15 bits and adds a constant, so that
checksums of data that holds checksums stay useful. Beside each file, a file
with the suffix ``.index`` holds the 8-byte offset of each record, for reads in
any order. Files follow each other in document order.

Every task writes files of its own name and reports them; only reported files
count, so a task that is repeated after a lost executor does no harm. Files go
to any store that Arrow can open, by the folder's address.

Odd input: a null or empty text is a record of the end id alone. Rows that
repeat an id follow each other; rows without an id come first.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from situs.llm.words import blocks, hash_texts
from situs.sources.text_files import open_store

END_ID = 2
# A file is closed when it has this many bytes.
FILE_BYTES = 64 << 20
# Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_500_000
# Text encoded at once.
ENCODED_BYTES = 1 << 19
_MASK = 0xA282EAD8
_HEAD = struct.Struct("<qB")
# Stands for a missing document id.
_NO_ID = -(1 << 63)


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """A record that holds ``data``."""
    size = struct.pack("<Q", len(data))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), data, struct.pack("<I", masked_checksum(data))))


def pack(id: int | None, ids: bytes, width: int) -> bytes:
    """A document's serialized tokens from ids of 4 bytes each."""
    return _HEAD.pack(_NO_ID if id is None else id, width) + np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def unpack(data: bytes) -> tuple[int | None, bytes]:
    """The document id and its token ids, 4 bytes each."""
    id, width = _HEAD.unpack_from(data)
    return None if id == _NO_ID else id, np.frombuffer(data, f"<u{width}", offset=_HEAD.size).astype("<u4").tobytes()


def read_record(file) -> bytes | None:
    """The data of the record at the file's position; None at its end."""
    head = file.read(12)
    if not head:
        return None
    size, check = struct.unpack("<QI", head)
    if masked_checksum(head[:8]) != check:
        raise ValueError("record length is damaged")
    data = file.read(size + 4)
    if len(data) != size + 4 or struct.unpack("<I", data[-4:])[0] != masked_checksum(data[:-4]):
        raise ValueError("record data is damaged")
    return data[:-4]


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the ids of words.

    Such a tokenizer cuts a text before every single space between two other
    characters, and encodes each piece on its own. So the words between such
    spaces can be encoded, and remembered, on their own. Texts with other white
    space beside a space, or with one of the tokenizer's added tokens such as an
    end mark, are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()
        (self.line_end,) = np.frombuffer(self._ids(["\n"])[0], "<u4").tolist()

    def _ids(self, texts: list[str]) -> list[bytes]:
        # A few texts at a time, as an encoding takes far more room than its ids.
        out = []
        for k in range(0, len(texts), 128):
            coded = self.tokenizer.encode_batch_fast(texts[k : k + 128], add_special_tokens=False)
            out += [np.array(e.ids, "<u4").tobytes() for e in coded]
        return out

    def _each(self, words: list[str]) -> list[bytes]:
        """Ids of each word, encoding many at a time: a line end between two is a token of its own."""
        single = [k for k, w in enumerate(words) if w and "\n" not in w]
        groups = [single[i : i + 64] for i in range(0, len(single), 64)]
        out = dict.fromkeys(range(len(words)), b"")
        for group, ids in zip(groups, self._ids(["\n".join(words[k] for k in g) for g in groups])):
            line = np.frombuffer(ids, "<u4")
            ends = [-1, *np.flatnonzero(line == self.line_end).tolist(), len(line)]
            out.update((k, ids[4 * a + 4 : 4 * b]) for k, a, b in zip(group, ends, ends[1:]))
        rest = [k for k, w in enumerate(words) if "\n" in w]
        out.update(zip(rest, self._ids([words[k] for k in rest])))
        return list(out.values())

    def _forget(self) -> None:
        """Start the memory of words anew: sorted hashes, and where each word's ids lie in ``ids``.

        A word with white space at an end has size -1, as it can't be encoded on its own.
        """
        self.hash, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, "<u4")

    def _remember(self, hash: np.ndarray, words: pa.Array) -> None:
        """Add words that follow a space."""
        new = words.to_pylist()
        plain = [bool(w) and not w[0].isspace() and not w[-1].isspace() for w in new]
        ids = self._each([" " + w if ok else "" for w, ok in zip(new, plain)])
        size = np.array([len(i) // 4 for i in ids], np.int32)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        order = np.argsort(hash)
        at = np.searchsorted(self.hash, hash[order])
        self.hash = np.insert(self.hash, at, hash[order])
        self.begin = np.insert(self.begin, at, begin[order])
        self.size = np.insert(self.size, at, np.where(plain, size, -1)[order])

    def _find(self, words: pa.Array) -> np.ndarray:
        """Place of each different word in the memory, after learning the new ones."""
        hash = hash_texts(words)
        place = np.searchsorted(self.hash, hash)
        new = np.flatnonzero(np.append(self.hash, ~self.hash[-1:])[place] != hash) if len(self.hash) else np.arange(len(hash))
        if len(self.hash) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = np.arange(len(hash))
        if len(new):
            self._remember(hash[new], words.take(pa.array(new)))
        return np.searchsorted(self.hash, hash)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a string column, 4 bytes each; null is empty."""
        if not len(texts):
            return []
        parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        first = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # Different words of all texts are looked up once, then put in place together.
        words = parts.flatten()
        coded = words.dictionary_encode()
        found = self._find(coded.dictionary)
        # A text's first word follows no space. With white space at an end it may belong to what follows.
        heads = words.take(pa.array(first[:-1])).to_pylist()
        plain = np.array([one if not h else not (h[0].isspace() or h[-1].isspace()) for h, one in zip(heads, np.diff(first) == 1)])
        head_ids = self._each([h if ok else "" for h, ok in zip(heads, plain)])
        head_size = np.array([len(i) // 4 for i in head_ids], np.int64)
        size, begin = (x[found][coded.indices.to_numpy()].astype(np.int64) for x in (self.size, self.begin))
        size[first[:-1]] = np.where(plain, head_size, -1)
        begin[first[:-1]] = len(self.ids) + np.cumsum(head_size) - head_size
        special = np.zeros(len(texts), bool)
        for token in self.added:
            special |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(special | np.logical_or.reduceat(size < 0, first[:-1]))
        size = np.maximum(size, 0)
        total = np.concatenate([[0], np.cumsum(size)])
        flat = np.concatenate([self.ids, np.frombuffer(b"".join(head_ids), "<u4")])
        data = flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        ends = total[first]
        out = [data[a:b].tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
        for t, ids in zip(whole, self._ids([texts[int(t)].as_py() for t in whole])):
            out[t] = ids
        return out


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, as loading and learning take time."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_records(docs: DataFrame, folder: str, tokenizer: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write record files into ``folder`` and return the table of files, which is kept in ``folder/files``.

    Its columns are ``path``, ``part`` and ``file`` (the order of the files),
    ``n_records`` and ``n_tokens``. ``tokenizer`` is the path of a byte-level
    tokenizer's file on every machine.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        encoder, attempt, part = _encoder(tokenizer), uuid.uuid4().hex, TaskContext.get().partitionId()
        out, name, files, offsets, size, tokens = None, "", 0, [], 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            with store.open_output_stream(f"{root}/{name}.index") as index:
                index.write(np.array(offsets, "<u8").tobytes())
            row = {"path": f"{folder}/{name}", "part": part, "file": files, "n_records": len(offsets), "n_tokens": tokens}
            return pa.RecordBatch.from_pylist([row])

        for batch in (b for whole in batches for b in blocks(whole, "text", ENCODED_BYTES)):
            coded = encoder.encode(batch.column("text"))
            for id_, ids in zip(batch.column("id").to_pylist(), coded):
                if out is None:
                    name, offsets, size, tokens = f"{attempt}-{files:05d}.records", [], 0, 0
                    out = store.open_output_stream(f"{root}/{name}")
                record = frame(pack(id_, ids + struct.pack("<I", END_ID), encoder.width))
                out.write(record)
                offsets.append(size)
                size += len(record)
                tokens += len(ids) // 4 + 1
                if size >= FILE_BYTES:
                    yield close()
                    out, files = None, files + 1
        if out is not None:
            yield close()

    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    ordered = (
        docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    files = ordered.mapInArrow(write, "path string, part long, file long, n_records long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_records(files: DataFrame) -> DataFrame:
    """Per document of the record files: ``id``, ``start`` (ids before it), ``n_tokens`` and ``ids`` as 4-byte values."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = open_store(row["path"])
            start, rows, size = row["start"], [], 0
            with store.open_input_stream(path, buffer_size=1 << 20) as file:
                while (data := read_record(file)) is not None:
                    id, ids = unpack(data)
                    rows.append((id, start, len(ids) // 4, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size > 4 << 20:
                        yield _record_batch(rows)
                        rows, size = [], 0
            yield _record_batch(rows)

    before = Window.partitionBy(F.lit(0)).orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "id long, start long, n_tokens long, ids binary")


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "start", "n_tokens", "ids"])
