"""URL verdicts from host and path rules and a cascade of Bloom filters.

The cascade answers, without a join and without errors, whether a host of the
corpus is on a block list. Its first filter holds the listed hosts; some other
hosts of the corpus pass it by mistake. The second filter holds those, the third
the listed hosts that pass the second, and so on until no mistake is left. The
first filter that a host does not pass decides.

Hosts beyond the number that one cascade may hold are dealt by hash to several
cascades. Pages then travel to the cascade of their host, so each is tested once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from barledger.llm.storage import StagedTables

#: (verdict, host, path prefix); the longest fitting rule wins.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Host names that hold one of these words are listed by :func:`suspicious_hosts`.
SUSPICIOUS_WORDS = ["spam", "pills", "casino", "porn", "viagra", "warez", "phishing"]
#: Keys of one cascade. More keys are dealt by hash to several.
KEYS_PER_CASCADE = 20_000_000
#: Tasks that the pages of one cascade are spread over, if there are several.
PAGE_GROUPS = 64


def _lower(name: str | Column) -> Column:
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str = "url") -> Column:
    rest = F.expr(f"substring({url}, instr({url}, '://') + 3)")
    host = _lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    return F.when(F.instr(url, "://") > 0, host).otherwise("")


def url_path(url: str = "url") -> Column:
    rest = F.expr(f"substring({url}, instr({url}, '://') + 3)")
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def _fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """(rule text, verdict) of the longest rule that fits columns host and path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _key_hashes(level: int) -> list[Column]:
    """Two hashes of a key, short enough that their sums and multiples stay exact."""
    return [F.shiftrightunsigned(h, 8) for h in (F.xxhash64("key", F.lit(level)), F.xxhash64(F.lit(level), "key"))]


def _bit(i: int, size: int, level: int) -> Column:
    """The i-th bit position of a key in a level's filter of ``size`` bits."""
    a, b = _key_hashes(level)
    return (a + b * i) % F.lit(size)


@dataclass
class BloomCascade:
    """Alternating filters; ``levels`` holds (bits as bytes, number of hashes)."""

    levels: list[tuple[np.ndarray, int]]

    def listed(self, n: int, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Membership of ``n`` keys, from two hashes of each key for every level."""
        answer = np.full(n, len(self.levels) % 2 == 1)
        undecided = np.ones(n, bool)
        for level, (bits, hashes) in enumerate(self.levels):
            inside = np.ones(n, bool)
            for i in range(hashes):
                at = (a[level] + b[level] * np.int64(i)) % np.int64(len(bits) * 8)
                inside &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            answer[undecided & ~inside] = level % 2 == 1
            undecided &= inside
        return answer


def build_cascade(keys: DataFrame, tables: StagedTables) -> BloomCascade:
    """Encode which keys are listed.

    ``keys`` has every ``key`` of the corpus once, with ``listed``. Each level
    costs about 1.44 bits a key and factor two of errors it avoids.
    """
    levels: list[tuple[np.ndarray, int]] = []
    rest = tables.keep(keys)
    while True:
        wanted = len(levels) % 2 == 0
        n = dict(rest.groupBy("listed").count().collect())
        if not n.get(wanted):
            return BloomCascade(levels)
        errors = 0.5 if levels else min(0.5, max(1e-4, n[True] / max(1, n.get(False, 0)) / math.sqrt(2)))
        hashes = max(1, round(-math.log2(errors)))
        size = max(64, -(-int(n[wanted] * hashes / math.log(2)) // 8) * 8)
        places = F.array(*[_bit(i, size, len(levels)) for i in range(hashes)])
        words = (
            rest.where(F.col("listed") == wanted)
            .select(F.explode(places).alias("at"))
            .groupBy(F.expr("at div 8").alias("byte"))
            .agg(F.expr("bit_or(shiftleft(1, cast(at % 8 as int)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(size // 8, np.uint8)
        bits[words.column("byte").to_numpy()] = words.column("bits").to_numpy()
        levels.append((bits, hashes))
        # The next level must tell the encoded keys from the others that pass by mistake.
        shared = keys.sparkSession.sparkContext.broadcast(BloomCascade([(bits, hashes)]))
        passes = _tested(rest, shared, [len(levels) - 1], "passes")
        rest = tables.keep(passes.where("passes").select("key", "listed"))


def _tested(rows: DataFrame, shared, levels: list[int], name: str) -> DataFrame:
    """``rows`` with a boolean column that says whether the cascade lists ``key``."""
    n = len(levels)
    hashed = rows.select(
        "*",
        *[_key_hashes(k)[0].alias(f"__a{k}") for k in levels],
        *[_key_hashes(k)[1].alias(f"__b{k}") for k in levels],
    )

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.num_columns - 2 * n
            values = [c.to_numpy() for c in batch.columns[own:]]
            listed = shared.value.listed(batch.num_rows, values[:n], values[n:])
            yield pa.RecordBatch.from_arrays([*batch.columns[:own], pa.array(listed)], [*batch.schema.names[:own], name])

    return hashed.mapInArrow(test, StructType([*rows.schema.fields, StructField(name, BooleanType())]))


def _dealt(cascades: Iterable[BloomCascade], spark: SparkSession, tables: StagedTables) -> DataFrame:
    """Every level of every cascade as a row."""
    parts = []
    for part, cascade in enumerate(cascades):
        rows = [(part, level, hashes, bytearray(bits)) for level, (bits, hashes) in enumerate(cascade.levels)]
        parts.append(tables.keep(spark.createDataFrame(rows, "part long, level int, hashes int, bits binary")))
    return reduce(DataFrame.union, parts)


def _tested_where_dealt(rows: DataFrame, levels: DataFrame, part: Column, name: str) -> DataFrame:
    """``rows`` with a boolean column that says whether the cascade of ``part`` lists ``key``.

    Rows and levels meet in one shuffle: a task reads the levels of a cascade
    and then the rows that belong to it, and holds one cascade at a time. Rows
    of one part, and of one key, are spread over ``PAGE_GROUPS`` groups.
    """
    n = (levels.agg(F.max("level")).first()[0] or 0) + 1
    names, own = [*rows.columns, name], len(rows.columns)
    hashes = [h for k in range(n) for h in _key_hashes(k)]
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(PAGE_GROUPS))
    sent = rows.select(
        *rows.columns, *[h.alias(f"__h{i}") for i, h in enumerate(hashes)],
        part.alias("__part"), spread.alias("__group"),
        F.lit(None).cast("int").alias("__level"), F.lit(None).cast("int").alias("__hashes"), F.lit(None).cast("binary").alias("__bits"),
    )
    filters = levels.select(
        F.col("part").alias("__part"), F.explode(F.expr(f"sequence(0L, {PAGE_GROUPS - 1}L)")).alias("__group"),
        F.col("level").alias("__level"), F.col("hashes").alias("__hashes"), F.col("bits").alias("__bits"),
    )
    met = (
        sent.unionByName(filters, allowMissingColumns=True)
        .repartition("__part", "__group")
        .sortWithinPartitions("__part", "__group", F.col("__level").asc_nulls_last())
    )

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade, of = BloomCascade([]), None
        for batch in batches:
            group = batch.column("__part").to_numpy() * PAGE_GROUPS + batch.column("__group").to_numpy()
            level = batch.column("__level").fill_null(-1).to_numpy()
            cuts = np.flatnonzero((np.diff(group) != 0) | (level[1:] >= 0)) + 1
            for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), len(group)]):
                # A run starts with at most one level, which may have rows behind it.
                if group[at] != of:
                    cascade, of = BloomCascade([]), group[at]
                if level[at] >= 0:
                    bits = np.frombuffer(batch.column("__bits")[at].as_py(), np.uint8)
                    cascade.levels.append((bits, batch.column("__hashes")[at].as_py()))
                    at += 1
                if at == to:
                    continue
                part_rows = batch.slice(at, to - at)
                values = [c.to_numpy() for c in part_rows.columns[own : own + 2 * n]]
                listed = cascade.listed(to - at, values[::2], values[1::2])
                yield pa.RecordBatch.from_arrays([*part_rows.columns[:own], pa.array(listed)], names)

    return met.mapInArrow(test, StructType([*rows.schema.fields, StructField(name, BooleanType())]))


def suspicious_hosts(words: list[str] = SUSPICIOUS_WORDS) -> Column:
    """Whether a host's own name holds one of the words."""
    found = F.lit(False)
    for word in words:
        found = found | F.col("key").contains(word)
    return found


def _universe(hosts: DataFrame, listed: Column | DataFrame) -> DataFrame:
    """Every distinct ``key`` of ``hosts`` once, with whether it is listed."""
    if isinstance(listed, Column):
        return hosts.distinct().withColumn("listed", listed)
    names = listed.select(_lower("host").alias("key"), F.lit(True).alias("listed"), F.lit(False).alias("met")).where("key is not null")
    both = hosts.select("key", F.lit(False).alias("listed"), F.lit(True).alias("met")).union(names)
    return both.groupBy("key").agg(F.max("listed").alias("listed"), F.max("met").alias("met")).where("met").drop("met")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, listed: Column | DataFrame | None = None,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule and verdict.

    A rule fits its host with all subdomains, where the path starts with the
    rule's. Pages without a fitting rule are blocked if their host is listed.
    ``listed`` is a table with a column ``host``, of any size, whose null and
    repeated names do no harm; or a condition on the column ``key``, by default
    that the name holds a suspicious word. Urls that are null or lack ``://``
    have an empty host and path and are allowed unless the empty host is listed.
    Other columns are ignored; no pages give an empty result.
    """
    spark = pages.sparkSession
    tables = StagedTables(spark, "url-filter")
    listed = suspicious_hosts() if listed is None else listed
    judged = pages.select("page_id", url_host().alias("host"), url_path().alias("path")).withColumn("found", _fitting_rule(rules))
    judged = judged.select("page_id", "host", "path", "found.rule", "found.verdict", F.col("host").alias("key"))
    universe = tables.keep(_universe(judged.where("rule is null").select("key"), listed))
    parts = max(1, -(-universe.count() // keys_per_cascade))
    part = F.pmod(F.xxhash64(F.lit("part"), "key"), F.lit(parts))
    if parts == 1:
        cascade = build_cascade(universe, tables)
        judged = _tested(judged, spark.sparkContext.broadcast(cascade), list(range(len(cascade.levels))), "listed")
    else:
        levels = _dealt((build_cascade(universe.where(part == k), tables) for k in range(parts)), spark, tables)
        judged = _tested_where_dealt(judged, levels, part, "listed")
    verdict = F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
