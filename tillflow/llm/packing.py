"""Pack the token ids of documents into training sequences of one length.

A document longer than a sequence is first cut into full windows. What is left
of it, and every shorter document, goes into the open window with the least
room that still holds it, the longest first (best-fit decreasing). A segment
tree over the remaining room finds that window in a few steps.

Each task packs its own documents in groups of a fixed number of ids, so that
its memory doesn't grow with its input. Only the last windows of a group have
much room left, so groups cost next to no padding, and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from tillflow.llm.token_files import byte_letters

ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers

_DOCS_AT_A_TIME = 256
_SLICE_CHARS = 1 << 20
_SEQUENCE_BITS = 33  # a sequence's id has the partition above its number there

# Characters that Python takes for white space and tokenizers don't.
_NOT_BLANK = "\x1c\x1d\x1e\x1f"
# Without the apostrophe, which may start an ending such as 's, a token of its own.
_MARKS = "".join(set(string.punctuation) - {"'"})


class KnownWords(dict):
    """The ids of each word met so far; a word is encoded when it is first looked up.

    For tokenizers that drop white space, lower-case all letters and never join
    two words.
    """

    def __init__(self, tokenizer, most: int = 500_000) -> None:
        self.tokenizer = tokenizer
        self.letters = byte_letters()
        self.most = most

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        lower = unicodedata.normalize("NFC", letters).lower()
        # Python lower-cases a sigma by its neighbours, tokenizers don't.
        if not lower.isalpha() or "Σ" in letters:
            ids = self.whole(word)
        elif lower != word:
            ids = self[lower] + (self[word[len(letters) :]] if len(letters) < len(word) else b"")
        else:
            shown = word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class SpacedEncoder:
    """Encodes texts word by word, or as a whole with tokenizers that don't allow that."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        cleaning = (parts.get("normalizer") or {}).get("normalizers", [])
        splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.words = KnownWords(Tokenizer.from_str(definition))
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        self.by_word = (
            [step["type"] for step in cleaning] == ["NFC", "Replace", "Lowercase"]
            and [step["type"] for step in splits] == ["Split", "ByteLevel"]
            and splits[0]["behavior"] == "Removed"
            and bool(splits[0]["invert"] and parts["model"].get("end_of_word_suffix"))
        )

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(t in text for t in self.added) or any(c in text for c in _NOT_BLANK):
            return self.words.whole(text)
        return b"".join(b"".join(map(self.words.__getitem__, part.split())) for part in _slices(text))


def _slices(text: str) -> Iterator[str]:
    """A text in parts of about a million characters, each ending before a space."""
    at = 0
    while at < len(text):
        to = text.find(" ", at + _SLICE_CHARS)
        to = len(text) if to < 0 else to
        yield text[at:to]
        at = to


class OpenWindows:
    """Windows by the room left in them: a segment tree of how many there are in each range of room."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room of at least ``length``, with that room."""
        at = self.leaves + length
        while not self.counts[at]:
            while at & 1:  # a right half: go on beside the range that it ends
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        at = self.leaves + room
        while at:
            self.counts[at] += change
            at >>= 1


def best_fit(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Pack documents of these lengths into windows: each a list of (document, start, length)."""
    packed = [[(doc, start, window)] for doc, n in enumerate(lengths) for start in range(0, n - window + 1, window)]
    rest = [(n % window, doc) for doc, n in enumerate(lengths) if n % window]
    opened = OpenWindows(window)
    for length, doc in sorted(rest, key=lambda r: (-r[0], r[1])):
        found = opened.take_tightest(length)
        if found is None:
            found = len(packed), window
            packed.append([])
        number, room = found
        packed[number].append((doc, lengths[doc] - length, length))
        opened.put(number, room - length)
    return packed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    text: str = "text",
    key: str = "doc_id",
    group_ids: int = 1 << 23,
) -> DataFrame:
    """Encode all documents and pack them into sequences of at most ``window`` ids.

    One row for each sequence: ``sequence_id``, ``ids`` (binary, little-endian
    unsigned 32-bit integers, without padding) and ``pieces``, an array with,
    for each piece of a document in it, the document's ``key``, the piece's
    ``start`` in the document, its ``length``, its ``place`` in the sequence and
    ``key_ids``, the number of ids of the whole document. ``end_id`` follows each
    document's ids, so a null or empty text has one. Repeated and null keys are
    documents of their own; other columns are left out. An empty table gives no
    sequences. A task packs its documents whenever it holds ``group_ids`` ids.
    Sequence ids depend on how the table is split, so store the result before
    reading it twice.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = array("I", [end_id]).tobytes()
    rows = docs.select(docs[key].cast(LongType()).alias("key"), docs[text].alias("text"))
    piece = pa.struct([(name, pa.int64()) for name in ("key", "start", "length", "place", "key_ids")])

    def sequences(keys: list[int | None], encoded: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(ids) // ID_BYTES for ids in encoded]
        packed = best_fit(lengths, window)
        ids, pieces = [], []
        for parts in packed:
            place, own = 0, []
            for doc, start, length in parts:
                own.append((keys[doc], start, length, place, lengths[doc]))
                place += length
            ids.append(b"".join(encoded[doc][start * ID_BYTES : (start + length) * ID_BYTES] for doc, start, length in parts))
            pieces.append([dict(zip(("key", "start", "length", "place", "key_ids"), p)) for p in own])
        return pa.RecordBatch.from_arrays(
            [pa.array(range(first, first + len(packed)), pa.int64()), pa.array(ids, pa.binary()), pa.array(pieces, pa.list_(piece))],
            ["sequence_id", "ids", "pieces"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder(shared.value)
        number = TaskContext.get().partitionId() << _SEQUENCE_BITS
        keys, encoded, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), _DOCS_AT_A_TIME):
                some = batch.slice(at, _DOCS_AT_A_TIME)
                for doc, words in zip(some.column(0).to_pylist(), some.column(1).fill_null("").to_pylist()):
                    keys.append(doc)
                    encoded.append(encoder.encode(words) + end)
                    held += len(encoded[-1]) // ID_BYTES
                    if held >= group_ids:
                        out = sequences(keys, encoded, number)
                        yield out
                        number += len(out)
                        keys, encoded, held = [], [], 0
        if keys:
            yield sequences(keys, encoded, number)

    fields = "key:bigint,start:bigint,length:bigint,place:bigint,key_ids:bigint"
    return rows.mapInArrow(pack, f"sequence_id long, ids binary, pieces array<struct<{fields}>>")
