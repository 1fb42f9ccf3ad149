"""Judge URLs by host and path rules with a sort-merge range join.

A host's labels in reverse order, as in ``com.example.www.``, put a domain and
all of its subdomains side by side. So a rule's host is an interval of the
sorted hosts, and intervals either nest or are apart. Each task sweeps over its
stretch of the sorted hosts and keeps a stack of the rules whose interval it is
in.

The stretches are cut so that each has about as many URLs, whatever the hosts:
one host's URLs may fill many of them. A rule goes to every stretch that its
interval meets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_SAMPLE_PER_STRETCH = 50
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each followed by a point."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class RuleStack:
    """The rules whose host interval the sweep is in, the innermost last."""

    def __init__(self) -> None:
        self.open: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, {}))
        known = self.open[-1][1].get(path)
        self.open[-1][1][path] = min(known, (verdict, rule), key=lambda r: r[0] != "block") if known else (verdict, rule)

    def best(self, key: str, path: str) -> tuple[str, str] | None:
        """Verdict and name of the longest rule that fits, the innermost of equally long ones."""
        self.move_to(key)
        found, most = None, -1
        for own, paths in self.open:
            for size in {len(p) for p in paths}:
                rule = paths.get(path[:size]) if size <= len(path) else None
                if rule and len(own) + size >= most:
                    found, most = rule, len(own) + size
        return found


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", stretches: int | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits the URLs of its host and of all subdomains whose path starts
    with the rule's. The longest rule that fits decides; of two rules for the
    same host and path, the one that blocks. Without one, ``rule`` is null and
    the verdict is ``default``. A null URL and one without ``://`` have an empty
    host and path. Columns of ``urls`` with those four names are replaced.
    """
    spark = urls.sparkSession
    n = stretches or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = url_host(F.col(url))
    # The hash orders the URLs of one host, so that a cut can go through them.
    spread = F.hex(F.xxhash64(F.col(url), F.monotonically_increasing_id()))
    rows = urls.select(
        F.struct("*").alias("row"), host.alias("host"), url_path(F.col(url)).alias("path"), spread.alias("spread")
    ).withColumn("key", host_key(F.col("host")))
    # Another hash draws the sample, or it would only hold each host's first URLs.
    sample = (
        rows.select(F.concat("key", F.lit(" "), "spread").alias("at"))
        .orderBy(F.xxhash64(F.lit("sample"), "at"), "at")
        .limit(n * _SAMPLE_PER_STRETCH)
    )
    places = sorted(r["at"] for r in sample.collect())
    cuts = places[_SAMPLE_PER_STRETCH::_SAMPLE_PER_STRETCH]

    @F.arrow_udf(T.IntegerType())
    def stretch(at: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, x) for x in at.to_pylist()], pa.int32())

    rule_rows = (
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .withColumn("host", F.translate("host", _UPPER, _LOWER))
        .withColumn("key", host_key(F.col("host")))
        .withColumn("stretch", F.explode(F.sequence(stretch(F.col("key")), stretch(F.concat("key", F.lit(_LAST))))))
    )
    fields = ["stretch", "key", "path", "host", "verdict", "row"]
    found = rows.select(stretch(F.concat("key", F.lit(" "), "spread")).alias("stretch"), "key", "path", "host", F.lit(None).cast("string").alias("verdict"), "row")
    both = rule_rows.select(*fields[:-1], F.lit(None).cast(rows.schema["row"].dataType).alias("row")).union(found)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, stack = None, RuleStack()
        for batch in batches:
            at, keys, paths, hosts, verdicts = (batch.column(i).to_pylist() for i in range(5))
            kept, out = [], []
            for i, key in enumerate(keys):
                if at[i] != now:
                    now, stack = at[i], RuleStack()
                if verdicts[i] is not None:
                    stack.add(key, paths[i], hosts[i] + paths[i], verdicts[i])
                else:
                    kept.append(i)
                    out.append(stack.best(key, paths[i]) or (default, None))
            own = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own.column(5), own.column(3), own.column(2), pa.array([r[1] for r in out], pa.string()), pa.array([r[0] for r in out], pa.string())],
                ["row", "host", "path", "rule", "verdict"],
            )

    schema = T.StructType(
        [T.StructField("row", rows.schema["row"].dataType)] + [T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]
    )
    judged = (
        both.repartitionById(n, "stretch")
        .sortWithinPartitions("stretch", "key", F.col("verdict").isNull())
        .mapInArrow(sweep, schema)
    )
    added = ["host", "path", "rule", "verdict"]
    return judged.select(*[F.col("row")[c].alias(c) for c in urls.columns if c not in added], *added)
