"""Remove passages that repeat across documents, by content-defined chunking.

A gear rolling hash over the last 32 bytes decides where a text is cut, always
before white space. So the cuts depend on the words around them only, and an
insertion moves no cut further on. Chunks have different lengths and are
compared by a digest. A passage that occurs again consists of known chunks but
for its two ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.words import PIECE_BYTES, UNSPACED, cut_rows, span_hashes, text_buffers, unused
from tillflow.session import materialize, scratch_dir
from tillflow.sources import fs

_WINDOW = 32  # a 32-bit hash that moves by one bit for each byte forgets older ones
_GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)
# One in this many places before white space is a cut, so a chunk has four words on average.
_CUT_EVERY = 4
# Texts without white space can be cut before characters too: Chinese and Japanese ones from this byte on,
# Thai, Lao, Tibetan, Myanmar and Khmer ones by their first two bytes.
_WIDE_LEAD_BYTE = 0xE3
_WORD = re.compile(f"[{UNSPACED}]|[^\\s{UNSPACED}]+")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 32 bytes, each moved up by its age."""
    out = _GEAR[data]
    reach = 1
    while reach < _WINDOW:
        older = out[:-reach] << np.uint32(reach)
        out = out.copy()
        out[reach:] += older
        reach *= 2
    return out


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start in the bytes of some rows; each row that isn't empty starts one."""
    hashes = gear_hashes(data) >> np.uint32(16)  # the upper bits depend on the whole window
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    wide = data >= _WIDE_LEAD_BYTE
    lead = np.flatnonzero((data[:-1] == 0xE0) | (data[:-1] == 0xE1))
    after = data[lead + 1]
    low = (data[lead] == 0xE0) & (after >= 0xB8) | (data[lead] == 0xE1) & (np.isin(after, (0x80, 0x81, 0x82, 0x9E, 0x9F)))
    wide[lead[low]] = True
    at = np.flatnonzero((space | wide) & (hashes % _CUT_EVERY == 0))
    row = np.searchsorted(offsets, at, "right") - 1
    # The first window of a row would reach into the row before.
    return np.union1d(at[at - offsets[row] >= _WINDOW], offsets[:-1][np.diff(offsets) > 0])


@dataclass
class Chunks:
    """The chunks of some neighbouring rows."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    first: np.ndarray  # number of each row's first chunk, and the number of chunks

    def digests(self) -> np.ndarray:
        """A 64-bit digest of each chunk; the case of A-Z doesn't count."""
        return span_hashes(self.data, self.starts, np.append(self.starts[1:], len(self.data)))


def chunks_of(texts: pa.Array) -> Iterator[Chunks]:
    data, offsets = text_buffers(texts)
    for a, b in cut_rows(offsets, PIECE_BYTES):
        own, bounds = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts = chunk_starts(own, bounds)
        yield Chunks(own, bounds, starts, np.searchsorted(starts, bounds))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _digests(texts: pa.Array) -> pa.Array:
    """The distinct digests of each text."""
    rows = []
    for chunks in chunks_of(texts):
        digests = chunks.digests().view(np.int64)
        rows += [np.unique(digests[a:b]) for a, b in zip(chunks.first[:-1], chunks.first[1:])]
    sizes = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


_CLEANED = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("words", T.LongType()),
    ]
)
_ARROW_CLEANED = pa.struct(
    [
        ("text", pa.string()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("words", pa.int64()),
    ]
)


def _without_repeats(least_words: int):
    """A column function that cuts runs of known chunks out of texts.

    A chunk is known if its digest is in the second column or came before in
    the same text.
    """

    def cut(texts: pa.Array, known: pa.Array) -> pa.Array:
        rows, at = [], 0
        for chunks in chunks_of(texts):
            digests = chunks.digests().view(np.int64)
            for row, (a, b) in enumerate(zip(chunks.first[:-1], chunks.first[1:])):
                own = digests[a:b]
                repeated = np.ones(len(own), bool)
                repeated[np.unique(own, return_index=True)[1]] = False
                if known[at].is_valid:
                    repeated |= np.isin(own, known[at].values.to_numpy())
                marks = np.flatnonzero(repeated)
                if len(marks):
                    begin, end = chunks.offsets[row], chunks.offsets[row + 1]
                    text = chunks.data[begin:end].tobytes()
                    rows.append(_cut_runs(text, np.append(chunks.starts[a:b], end) - begin, marks, least_words))
                else:
                    rows.append({"text": texts[at].as_py(), "spans": [], "words": 0})
                at += 1
        return pa.array(rows, _ARROW_CLEANED)

    return cut


def _cut_runs(text: bytes, bounds: np.ndarray, marks: np.ndarray, least_words: int) -> dict:
    """Cut out each run of neighbouring marked chunks that has enough words."""
    kept, spans, words, done = [], [], 0, 0
    for run in np.split(marks, np.flatnonzero(np.diff(marks) > 1) + 1):
        a, b = int(bounds[run[0]]), int(bounds[run[-1] + 1])
        size = len(_WORD.findall(text[a:b].decode()))
        if size >= least_words:
            kept.append(text[done:a])
            spans.append({"start": len(text[:a].decode()), "end": len(text[:b].decode())})
            words += size
            done = b
    return {"text": b"".join([*kept, text[done:]]).decode(), "spans": spans, "words": words}


def remove_repeated_passages(
    docs: DataFrame, out: str = "repeats", least_words: int = 25, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Cut every passage out of ``text`` that another place has too, but for one of them.

    Of equal chunks, the one in the document with the smallest key stays, and
    the first one there. Neighbouring repeated chunks are cut out when they have
    at least ``least_words`` words together. That is the inner part of a
    passage: its ends belong to chunks with other words around it, and chunks
    have four words on average. So a passage of 50 words is nearly always
    found, and one of fewer than ``least_words`` never cut. Each letter of a
    script without spaces, such as Chinese or Thai, counts as a word.

    A column ``out`` is added with ``spans`` (character ranges of the original
    text that were cut out) and ``words``, their number of words. Null and
    empty texts stay as they are. Keys are integers; rows that repeat a key
    count as one document, and in a row without a key only what repeats within
    its own text is cut.
    """
    spark = docs.sparkSession
    same_key, known_chunks, result = (unused(name, docs.columns) for name in ("_key", "_known", "_cut"))
    path = scratch_dir(spark, "chunks")
    docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), _digests(F.col(text)).alias("digests")
    ).write.parquet(path)
    chunks = spark.read.parquet(path).select("key", F.explode("digests").alias("digest"))
    repeated = chunks.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    known = materialize(
        chunks.join(repeated.select("digest", "first"), "digest")
        .where("key != first")
        .groupBy(F.col("key").alias(same_key))
        .agg(F.collect_set("digest").alias(known_chunks)),
        "known-chunks",
    )
    fs.delete(spark, path)  # the largest intermediate table
    cut = F.arrow_udf(_without_repeats(least_words), _CLEANED)
    # What is known grows with the corpus, so it is never sent whole to each executor.
    cleaned = docs.join(known.hint("merge"), docs[key] == known[same_key], "left").withColumn(result, cut(docs[text], known[known_chunks]))
    columns = [F.col(result)["text"].alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != out]
    return cleaned.select(*columns, F.struct(F.col(result)["spans"].alias("spans"), F.col(result)["words"].alias("words")).alias(out))
