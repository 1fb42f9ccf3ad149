"""Find phrases whose words stand together far more often than chance would have it.

Words are numbered first. Each task encodes its texts in blocks, with the numbers
that words have in the block's own list; the lists, which are short, are then
joined with the corpus's vocabulary, so no task needs all of it. Runs of two and
three words are counted in exact counting quotient filters, built by task and
merged by range of quotients. Since the filter's permutation spreads phrases
evenly and a frequent phrase is one entry of each task, no range is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.counting_filter import Filter, join_ids, merge, pack, split_ids, unpack
from tillflow.llm.words import cut_rows, text_buffers
from tillflow.session import materialize

_ROW_BITS = 33  # as in monotonically_increasing_id, the partition is above the row number
_BLOCK_BYTES = 16 << 20
_WORDS_AT_A_TIME = 1 << 19
_RANKED_PARTS = 200

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_ENDS = np.isin(_BYTES, [*b".,;:!?\n\x0b\x0c\r"])  # end a piece of text that phrases don't cross
_IN_WORD = ~_ENDS & ~np.isin(_BYTES, [*b" \t"])


def number_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and each word's number in that list with whether it begins a piece."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = _LOWER[data[inside[1:-1]]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    pieces = np.cumsum(_ENDS[data] | edge[:-1])[starts]
    begins = np.ones(len(starts), bool)
    begins[1:] = pieces[1:] != pieces[:-1]
    return coded.dictionary, coded.indices.to_numpy(), begins


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language: their words, how often each occurs, and all texts as word numbers."""
    number = TaskContext.get().partitionId() << _ROW_BITS
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).take(pa.array(np.flatnonzero(langs.indices.to_numpy() == code)))
            data, offsets = text_buffers(texts)
            for a, b in cut_rows(offsets, _BLOCK_BYTES):
                words, numbers, begins = number_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                if len(numbers):
                    counts = np.bincount(numbers, minlength=len(words))
                    coded = (numbers.astype("<u4") << 1) | begins
                    lists = [pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), v) for v in (words.cast(pa.binary()), pa.array(counts))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([lang]), *lists, pa.array([len(numbers)]), pa.array([coded.tobytes()], pa.binary())],
                        ["block", "lang", "words", "counts", "n", "coded"],
                    )
                    number += 1


def count_phrases(coded: bytes, ids: np.ndarray, bits: int) -> Iterator[Filter]:
    """Count the runs of two and three words of a block, some at a time; ``ids`` are its words' ids, 0 for words left out."""
    codes = np.frombuffer(coded, "<u4")
    for at in range(0, len(codes), _WORDS_AT_A_TIME):
        some = codes[at : at + _WORDS_AT_A_TIME + 2]  # the next ones begin with the last two
        word = ids[some >> 1]
        joined = (word[:-1] > 0) & (word[1:] > 0) & (some[1:] & 1 == 0)
        two = np.flatnonzero(joined[:_WORDS_AT_A_TIME])
        three = np.flatnonzero(joined[:-1] & joined[1:])
        first = np.concatenate([np.zeros(len(two), np.uint64), word[three]])
        second, third = (np.concatenate([word[two + i], word[three + i + 1]]) for i in (0, 1))
        quotients, remainders = split_ids(first, second, third, bits)
        yield merge([Filter(quotients, remainders, np.ones(len(quotients), np.int64))])


def phrase_counts(blocks: DataFrame, vocabulary: DataFrame, words: int, least: int, most_entries: int) -> DataFrame:
    """Runs of two (``first`` is 0) and three word ids that occur ``least`` times or more, with their ``count``."""
    bits = max(1, words.bit_length())
    slices = min(1 << bits, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = [(i << bits) // slices for i in range(slices + 1)]

    listed = blocks.select("block", "lang", F.posexplode("words").alias("place", "word"))
    known = listed.join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
    ids = known.groupBy("block").agg(F.collect_list(F.struct(F.col("place"), F.col("id"))).alias("ids"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Filter] = []
        for batch in batches:
            for row in range(len(batch)):
                places = batch.column(1)[row].values
                id_of = np.zeros(batch.column(2)[row].as_py(), np.uint64)
                id_of[places.field(0).to_numpy()] = places.field(1).to_numpy()
                for some in count_phrases(batch.column(0)[row].as_py(), id_of, bits):
                    held.append(some)
                    if sum(map(len, held)) >= most_entries:
                        held = [merge(held)]
                        if len(held[0]) >= most_entries // 2:
                            yield from sliced(held.pop())
        if held:
            yield from sliced(merge(held))

    def sliced(part: Filter) -> Iterator[pa.RecordBatch]:
        for i in range(slices):
            packed = pack(part, bounds[i], bounds[i + 1], bits)
            if packed[2]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i], pa.int32()), *(pa.array([p], pa.binary()) for p in packed)], ["slice", "runs", "remainders", "counters", "large"]
                )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, merged, waiting = None, [], []
        for batch in batches:
            for row in range(len(batch)):
                number, *packed = (c[row].as_py() for c in batch.columns)
                if number != at:
                    yield from frequent(merged + waiting)
                    at, merged, waiting = number, [], []
                waiting.append(unpack(packed, bounds[number], bounds[number + 1], bits))
                if sum(map(len, waiting)) > sum(map(len, merged)):
                    merged, waiting = [merge(merged + waiting)], []
        yield from frequent(merged + waiting)

    def frequent(parts: list[Filter]) -> Iterator[pa.RecordBatch]:
        if parts:
            whole = merge(parts)
            often = whole.counts >= least
            run = join_ids(whole.quotients[often], whole.remainders[often], bits)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(ids.astype(np.int64)) for ids in run), pa.array(whole.counts[often])], ["first", "second", "third", "count"]
            )

    filters = (
        blocks.select("block", "coded", F.size("words").alias("words"))
        .join(ids, "block")
        .select("coded", "ids", "words")
        .mapInArrow(count, "slice int, runs binary, remainders binary, counters binary, large binary")
    )
    return (
        filters.repartition("slice").sortWithinPartitions("slice").mapInArrow(add_up, "first long, second long, third long, count long")
    )


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * whole * whole / (left * right)) in numbers of 38 digits."""
    whole, left, right = (c.cast("decimal(18,0)") for c in (whole, left, right))
    over = (whole * whole).cast("decimal(38,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", over.cast("decimal(38,0)"), (left * right).cast("decimal(38,0)"))


def find_collocations(
    docs: DataFrame,
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
    most_entries: int = 3_000_000,
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that hold together best.

    Words are runs of characters other than spaces and tabs, in lower case (only
    A-Z change); phrases don't cross line ends or any of ``.,;:!?``. A phrase that
    occurs ``a`` times, at least ``least``, is cut in two where its parts, which
    occur ``l`` and ``r`` times, explain it best: its ``score`` is the lowest of
    floor(1,000,000 a a / (l r)), the first cut's if equal. A pair is left out if
    a phrase of three words that holds it occurs at least ``covered_percent`` in a
    hundred times as often. ``n`` is the number of words of the language. Phrases
    are ranked by score, count and text.

    A null text has no words; a null language is ``und``. Repeated rows count as
    often as they occur; other columns are ignored. A language without such
    phrases has no rows. Tasks hold about ``most_entries`` phrases before they
    hand them on.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    blocks = materialize(
        rows.mapInArrow(_encode_blocks, "block long, lang string, words array<binary>, counts array<long>, n long, coded binary"),
        "text-blocks",
    )
    sizes = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    counted = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word"))
    frequent = counted.agg(F.sum("w.counts").alias("f")).where(F.col("f") >= least)
    placed = materialize(frequent.withColumn("_row", F.monotonically_increasing_id()), "frequent-words")
    part = F.shiftright("_row", _ROW_BITS)
    parts = placed.groupBy(part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_words"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", (F.coalesce(F.sum("_words").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    vocabulary = placed.join(parts, part == F.col("_part")).select("lang", "word", "f", (F.col("_row") + F.col("_shift")).alias("id"))

    counts = materialize(phrase_counts(blocks, vocabulary, placed.count(), least, most_entries), "phrase-counts")
    left = vocabulary.select("lang", F.col("id").alias("second"), F.col("word").alias("word1"), F.col("f").alias("f1"))
    right = vocabulary.select(F.col("id").alias("third"), F.col("word").alias("word2"), F.col("f").alias("f2"))
    pairs = materialize(counts.where("first = 0").drop("first").join(left, "second").join(right, "third"), "word-pairs")

    triples = counts.where("first > 0")
    start = pairs.select(
        "lang", F.col("second").alias("first"), F.col("third").alias("second"), "word1", "word2", F.col("count").alias("count12"), "f1"
    )
    end = pairs.select("second", "third", F.col("word2").alias("word3"), F.col("count").alias("count23"), F.col("f2").alias("f3"))
    cuts = triples.join(start, ["first", "second"]).join(end, ["second", "third"])
    cuts = cuts.withColumn("early", _score(F.col("count"), F.col("f1"), F.col("count23"))).withColumn(
        "late", _score(F.col("count"), F.col("count12"), F.col("f3"))
    )
    early = F.col("early") <= F.col("late")
    long_phrases = cuts.select(
        "lang",
        F.concat_ws(" ", *(F.col(w).cast("string") for w in ("word1", "word2", "word3"))).alias("phrase"),
        F.col("count").alias("a"),
        F.when(early, F.col("f1")).otherwise(F.col("count12")).alias("l"),
        F.when(early, F.col("count23")).otherwise(F.col("f3")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    inside = triples.select(F.col("first").alias("second"), F.col("second").alias("third"), "count").unionByName(triples.select("second", "third", "count"))
    inside = inside.groupBy("second", "third").agg(F.max("count").alias("longer"))
    covered = inside.join(pairs.select("second", "third", "count"), ["second", "third"]).where(
        100 * F.col("longer") >= covered_percent * F.col("count")
    )
    short_phrases = pairs.join(covered.select("second", "third"), ["second", "third"], "left_anti").select(
        "lang",
        F.concat_ws(" ", F.col("word1").cast("string"), F.col("word2").cast("string")).alias("phrase"),
        F.col("count").alias("a"),
        F.col("f1").alias("l"),
        F.col("f2").alias("r"),
        _score(F.col("count"), F.col("f1"), F.col("f2")).alias("score"),
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each part of a language first, so that no task sorts all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    best_of_part = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    ranked = long_phrases.unionByName(short_phrases).withColumn("rank", best_of_part).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
