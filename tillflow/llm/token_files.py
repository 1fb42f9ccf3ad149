"""Token ids of a corpus as flat binary files that readers can memory-map.

A folder holds, for each partition of the corpus in key order,

- ``part-00000.ids``: the token ids of its documents one after another, as
  little-endian unsigned 16-bit integers if the vocabulary fits, else 32-bit;
- ``part-00000.offsets``: where each document starts in that file, counted in
  ids, and the end of the last, as little-endian unsigned 64-bit integers;
- ``part-00000.keys``: the documents' keys as little-endian 64-bit integers;

and ``index.json``: the integer size, and for each part its numbers of
documents and ids and how many of each come before it. The last two are prefix
sums over the parts, so a document's place in the whole corpus is its part's
base plus its own offset.

A task writes under a name of its own and renames when it is done. A task that
runs again, after an executor was lost or beside a slow one, puts the same
bytes in the same place.
"""

from __future__ import annotations

import json
import os
import re
import string
import uuid
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources import fs

_DOCS_AT_A_TIME = 256
_READ_IDS = 1 << 20

# Where a text can be cut without changing its tokens: before a space that
# starts a word. The space belongs to that word.
_CUT = re.compile(r"(?= \S)")
_ODD_SPACE = re.compile(r" \s")
_MARKS = "".join(set(string.punctuation) - {"'"})


def byte_letters() -> dict[int, int]:
    """The visible character that byte-level vocabularies use for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted({*range(256)} - {*visible})
    return {b: 256 + i for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts with a tokenizer of the tokenizers library.

    Byte-level BPE tokenizers never join letters across the start of a word,
    so each distinct word is encoded once and then looked up. Other tokenizers
    encode each text as a whole. ``encode`` gives each text's ids as the bytes
    of little-endian integers.
    """

    def __init__(self, definition: str, kept_words: int = 600_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before, model = parts.get("pre_tokenizer") or {}, parts["model"]
        self.by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not parts.get("normalizer")
            and model.get("type") == "BPE"
            and not model.get("dropout")
        )
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        self.kind = id_type(definition)
        self.letters = byte_letters()
        self.kept_words = kept_words
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._by_word(t) if self._can_cut(t) else self._whole(t) for t in texts]

    def _can_cut(self, text: str) -> bool:
        return self.by_word and not any(t in text for t in self.added)

    def _by_word(self, text: str) -> bytes:
        if "\0" in text or _ODD_SPACE.search(text):
            words = _CUT.split(text)
        else:
            words = text.replace(" ", "\0 ").split("\0")
        if len(self.words) > self.kept_words:
            self.words.clear()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            return b"".join([self.words.get(w) or self._word(w) for w in words])

    def _word(self, word: str) -> bytes:
        """Encode a word the first time: letters by the model, the rest by the whole tokenizer."""
        letters = word.rstrip(_MARKS)
        if letters.lstrip(" ").isalpha() and letters.count(" ") <= 1:
            ids = self._letters(letters)
            if len(letters) < len(word):
                ids += self.words.get(word[len(letters) :]) or self._letters(word[len(letters) :])
        else:
            ids = self._whole(word)
        self.words[word] = ids
        return ids

    def _letters(self, part: str) -> bytes:
        if part not in self.words:
            shown = part.encode().decode("latin-1").translate(self.letters)
            self.words[part] = self._bytes([t.id for t in self.tokenizer.model.tokenize(shown)])
        return self.words[part]

    def _whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.kind, ids).tobytes()


def id_type(definition: str) -> str:
    """``H`` for 16-bit ids if every id of the tokenizer fits, else ``I``."""
    from tokenizers import Tokenizer

    return "H" if Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "I"


_encoders: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that its words stay known."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a local path or of a URI; local files are memory-mapped."""
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(use_mmap=True), path
    system, at = pafs.FileSystem.from_uri(path)
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(system, pafs.LocalFileSystem) else system), at


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, text: str = "text", key: str = "doc_id"
) -> None:
    """Encode every document and write the files described above to a new folder ``path``.

    ``path`` must be in storage that all executors share. Documents are in
    ascending order of ``key`` (an integer column), those without a key first
    and equal keys together; ``end_id`` follows each document's ids. A null
    text has no ids of its own. An empty table gives an index without parts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast(definition)
    kind = id_type(definition)
    system, root = _open(path)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(path)
        encoder = _encoder(shared.value)
        end = array(kind, [end_id]).tobytes()
        part = f"part-{TaskContext.get().partitionId():05d}"
        own = f"{root}/.{part}-{uuid.uuid4().hex}"
        sizes, keys, unnamed = [], [], 0
        with system.open_output_stream(f"{own}.ids") as out:
            for batch in batches:
                unnamed += batch.column(0).null_count
                keys.append(batch.column(0).fill_null(0).to_numpy())
                for at in range(0, len(batch), _DOCS_AT_A_TIME):
                    for ids in encoder.encode(batch.column(1).slice(at, _DOCS_AT_A_TIME).fill_null("").to_pylist()):
                        out.write(ids + end)
                        sizes.append(len(ids) // len(end) + 1)
        if not sizes:
            system.delete_file(f"{own}.ids")
            return
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
        for name, values in (("offsets", offsets), ("keys", np.concatenate(keys).astype("<i8"))):
            with system.open_output_stream(f"{own}.{name}") as out:
                out.write(values.tobytes())
        for name in ("ids", "offsets", "keys"):
            system.move(f"{own}.{name}", f"{root}/{part}.{name}")
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "docs": [len(sizes)], "unnamed": [unnamed], "ids": [int(offsets[-1])]}
        )

    # The hash and row number only spread copies of one key over partitions.
    order = [F.col("_key").asc_nulls_first(), F.xxhash64("_text"), F.monotonically_increasing_id()]
    rows = (
        docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order[:2])
        .mapInArrow(write, "part string, docs long, unnamed long, ids long")
        .collect()
    )
    parts = [r.asDict() for r in sorted(rows, key=lambda r: (len(r["part"]), r["part"]))]
    for total, base in (("docs", "first_doc"), ("ids", "first_id")):
        for p, before in zip(parts, accumulate((p[total] for p in parts), initial=0)):
            p[base] = before
    fs.write_text(spark, f"{path}/index.json", json.dumps({"bytes": array(kind).itemsize, "parts": parts}))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder that ``write_token_files`` wrote.

    One row for each document: ``key``, ``start`` (the number of ids before it
    in the whole corpus), ``n_ids`` and ``ids`` (binary, little-endian unsigned
    32-bit integers).
    """
    index = json.loads(fs.read_text(spark, f"{path}/index.json"))
    parts, kind = index["parts"], f"<u{index['bytes']}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(path)
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            part = parts[number]
            column = lambda name, t: np.frombuffer(system.open_input_file(f"{root}/{part['part']}.{name}").read_buffer(), t)
            offsets, keys, ids = column("offsets", "<u8").astype(np.int64), column("keys", "<i8"), column("ids", kind)
            row = 0
            while row < len(keys):
                to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _READ_IDS, "right")) - 1)
                own = ids[offsets[row] : offsets[to]].astype("<u4")
                bounds = pa.array((offsets[row : to + 1] - offsets[row]) * 4, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row:to], mask=np.arange(row, to) < part["unnamed"]),
                        pa.array(part["first_id"] + offsets[row:to]),
                        pa.array(np.diff(offsets[row : to + 1])),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), to - row, [None, bounds.buffers()[1], pa.py_buffer(own)]
                        ).cast(pa.binary()),
                    ],
                    ["key", "start", "n_ids", "ids"],
                )
                row = to

    rows = spark.range(0, len(parts), 1, max(1, len(parts)))
    return rows.mapInArrow(read, "key long, start long, n_ids long, ids binary")
