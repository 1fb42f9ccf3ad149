"""Remove lines that repeat, nearly or exactly, across documents.

Lines are normalised and each keeps a few of its runs of three words, those with
the smallest hashes. Similar lines share most of their runs, so they nearly
always have two of the kept runs in common, and a join on runs finds them. Each
line also gets a SimHash: a number whose bits are votes of its words' hashes.
Similar lines differ in few bits, which rules out most lines that only share a
passage. The edit similarity of the others decides. Of each group that such links
connect, one line stays.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.edits import within_edits
from tillflow.llm.graph import connected_components
from tillflow.llm.line_prints import LINES, line_prints
from tillflow.llm.words import unused
from tillflow.session import materialize, scratch_dir, shuffles_removed
from tillflow.sources import fs

# Of 64 bits, lines with an edit similarity of 0.8 differ in 5 mostly and rarely in more than 13.
_FAR_BITS = 20
_SHARED_RUNS = 2
# Runs in more lines than this count as common.
_COMMON = 64


def normalised(line: Column) -> Column:
    """The line's letters in lower case, with one space for anything between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))


def _prints(least_words: int):
    """A column function that gives the fingerprints of each text's lines."""

    def prints(texts: pa.Array) -> pa.Array:
        return line_prints(texts, least_words)

    return F.arrow_udf(prints, LINES)


def run_keys(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """Keys by which lines that share two runs meet, and how many shared runs each key stands for.

    ``shared`` has the runs that several lines have, and how many lines. A rare run
    is a key of its own. A common one is a key only together with another run of its
    line, because lines that share nothing else would make pairs that grow with the
    square of their number.
    """
    rare = F.col("lines") <= _COMMON
    own = (
        lines.select("line", F.explode("runs").alias("run"))
        .join(shared.hint("shuffle_hash"), "run")
        .groupBy("line")
        .agg(F.collect_set(F.when(rare, F.col("run"))).alias("rare"), F.collect_set(F.when(~rare, F.col("run"))).alias("common"))
        .where(F.size("rare") + F.size("common") >= _SHARED_RUNS)
    )

    def with_others(run: Column) -> Column:
        others = F.array_remove(F.concat("rare", "common"), run)
        return F.transform(others, lambda other: F.xxhash64(F.least(run, other), F.greatest(run, other)))

    couples = F.array_distinct(F.flatten(F.transform("common", with_others)))
    key = lambda stands_for: lambda key: F.struct(key.alias("key"), F.lit(stands_for).alias("stands_for"))
    keys = F.concat(F.transform("rare", key(1)), F.transform(couples, key(2)))
    return lines.select("line", "size", "bits").join(own, "line").select("line", "size", "bits", F.inline(keys))


def _most_edits(size: Column, other_size: Column, similarity: float) -> Column:
    """The largest edit distance of similar lines of these lengths."""
    return F.floor(F.greatest(size, other_size) * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")


@F.arrow_udf(T.BooleanType())
def _similar(forms: pa.Array, others: pa.Array, most: pa.Array) -> pa.Array:
    return pa.array(map(within_edits, forms.to_pylist(), others.to_pylist(), most.to_pylist()), pa.bool_())


def remove_repeated_lines(
    docs: DataFrame,
    out: str = "removed_lines",
    least_words: int = 5,
    similarity: float = 0.8,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Remove lines of ``text`` that have an equal or similar line elsewhere, but for one of each group.

    Lines are equal when their normalised forms are. They are similar when the
    edit distance of their normalised forms is at most ``1 - similarity`` of the
    longer one. Similar lines are found if they share runs of words; for a
    ``similarity`` of 0.8 or more nearly all do. Of a
    group that such links connect, the line in the document with the smallest
    key stays, and the first one there. Lines of fewer than ``least_words`` words
    always stay; each letter of a script without spaces counts as a word.

    A column ``out`` with the number of lines removed is added. Null and empty
    texts stay as they are. Rows that repeat both key and text count as one row
    and keep the same lines. Documents without a key come first.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    own_row, gone = (unused(name, docs.columns) for name in ("_row", "_removed"))
    texts = docs.select(F.col(key).cast("long").alias("key"), row.alias("row"), F.col(text).alias("text"))
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "lines")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with shuffles_removed(spark):
            table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = stored(
        texts.select("key", "row", F.explode(_prints(least_words)("text")).alias("print")).select(
            F.struct("key", "row", "print.at").alias("place"), "print.line", "print.size", "print.bits", "print.runs"
        ),
        "lines",
    )
    distinct = stored(
        lines.groupBy("line", "size", "bits", "runs").agg(F.min("place").alias("first"), F.count("*").alias("copies")), "distinct"
    )

    runs = distinct.select(F.explode("runs").alias("run")).groupBy("run").agg(F.count("*").alias("lines"))
    keyed = stored(run_keys(distinct, stored(runs.where("lines > 1"), "shared-runs")), "keys")
    size, other_size = F.col("a.size"), F.col("b.size")
    # The edit distance is at least the difference in length.
    alike = F.abs(size - other_size) <= _most_edits(size, other_size, similarity)
    near = alike & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= _FAR_BITS)
    pairs = stored(
        keyed.alias("a")
        .join(keyed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.line") < F.col("b.line")) & near)
        .groupBy(F.col("a.line").alias("line"), F.col("b.line").alias("other"))
        .agg(F.sum("a.stands_for").alias("shared"))
        .where(F.col("shared") >= _SHARED_RUNS)
        .select("line", "other"),
        "pairs",
    )
    wanted = pairs.select("line").union(pairs.select("other")).distinct().join(distinct, "line")
    found = stored(
        wanted.select("line", F.col("first.row").alias("row"), F.col("first.at").alias("at"))
        .join(texts.select("row", "text").dropDuplicates(["row"]), "row")
        .select("line", normalised(F.split("text", "\n")[F.col("at")]).alias("form")),
        "forms",
    )

    def similar(pairs: DataFrame) -> DataFrame:
        other = found.select(F.col("line").alias("other"), F.col("form").alias("other_form"))
        most = _most_edits(F.length("form"), F.length("other_form"), similarity)
        forms = pairs.join(found, "line").join(other, "other").withColumn("most", most)
        return forms.where(_similar("form", "other_form", "most")).select("line", "other")

    # Most lines of a group are similar to its first one. Only pairs that this leaves apart are compared after that.
    links = stored(similar(pairs.groupBy("other").agg(F.min("line").alias("line"))), "first-links")
    groups = connected_components(links, "line", "other")
    apart = (
        pairs.join(groups.select(F.col("node").alias("line"), F.col("component").alias("a")), "line", "left")
        .join(groups.select(F.col("node").alias("other"), F.col("component").alias("b")), "other", "left")
        .where(F.coalesce("a", "line") != F.coalesce("b", "other"))
    )
    groups = connected_components(links.union(similar(apart.select("line", "other"))), "line", "other")
    grouped = distinct.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn(
        "component", F.coalesce("component", "line")
    )
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1")
    repeated = grouped.join(kept.select("component", "kept"), "component").select("line", "kept")
    found_again = (
        lines.join(repeated, "line")
        .where("place != kept")
        .groupBy(F.col("place.row").alias(own_row))
        .agg(F.collect_set("place.at").alias(gone))
    )
    removed = materialize(found_again, "removed-lines")
    fs.delete(spark, folder)
    left = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains(gone, i))
    cleaned = F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != out]
    return (
        docs.withColumn(own_row, row)
        .join(removed, own_row, "left")
        .select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias(out))
    )
