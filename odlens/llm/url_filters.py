"""Allow and block web addresses by rules on host and path, without joining them to the rules.

A cascade of Bloom filters answers exactly whether a key is listed, for every key
that occurs in the corpus. Its first filter holds the listed keys; the next one
holds those other keys of the corpus that pass it by mistake, the one after that
the listed keys that pass the second by mistake, and so on until no mistake is
left. Later filters shrink by a factor of about a hundred each. The filters are
built and read with SQL functions alone and reach the tasks as constants, so
judging the pages moves no data.

A rule is a host and the start of a path, such as ``example.com`` and ``/en/``. It
fits that host and all its subdomains. Of several fitting rules the longest wins,
then the one with the longer host. An address that no rule fits is allowed.

Defined cases: a null address and one without ``://`` have neither host nor path;
a rule given both ways blocks; rules with a null host or path are ignored; without
rules everything is allowed; repeated rows are judged alike.

The filters take ``BITS`` bits a rule in every task: 12 MB for ten million rules.
Lists of more than ``MOST_RULES`` are refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odlens.llm.storage import stored

BITS = 10
PROBES = 7
MOST_RULES = 100_000_000


def _places(code: Column, size: int) -> list[Column]:
    """The bits of a key's hash in a filter of ``size`` bits, a power of two."""
    first, step = code.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(code, 32).bitwiseOR(F.lit(1))
    return [(first + step * i).bitwiseAND(size - 1) for i in range(PROBES)]


class BloomFilter:
    """A Bloom filter of the column ``key``, held as one constant array of 64-bit words."""

    def __init__(self, keys: DataFrame, count: int, level: int):
        spark = keys.sparkSession
        self.level, self.size = level, 1 << max(6, (count * BITS - 1).bit_length())
        codes = keys.select(F.xxhash64(F.lit(level), "key").alias("code"))
        bits = codes.select(F.explode(F.array(*_places(F.col("code"), self.size))).alias("bit"))
        words = bits.select(F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 AS int))").alias("bits"))
        every = spark.range(self.size // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        filled = words.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = filled.select(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("bits"))
        name = f"bloom_{uuid.uuid4().hex}"
        spark.sql(f"DECLARE VARIABLE {name} ARRAY<BIGINT>")
        spark.sql(f"SET VARIABLE {name} = (SELECT bits FROM {{row}})", row=row)
        self.words = F.expr(f"session.{name}")

    def may_hold(self, key: Column) -> Column:
        def found(code: Column) -> Column:
            answer = F.lit(True)
            for place in _places(code, self.size):
                word = F.element_at(self.words, (F.shiftright(place, 6) + 1).cast("int"))
                answer &= F.getbit(word, place.bitwiseAND(63).cast("int")) == 1
            return answer

        return F.exists(F.array(F.xxhash64(F.lit(self.level), key)), found)  # hashes the key once


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``listed`` and ``corpus`` (both: one column ``key``)."""

    def __init__(self, listed: DataFrame, corpus: DataFrame):
        listed = listed.distinct()
        count = listed.count()
        if count > MOST_RULES:
            raise ValueError(f"{count} listed keys; the filters of a task hold {MOST_RULES} at most")
        self.levels = [BloomFilter(listed, count, 0)]
        passing = corpus.where(self.levels[0].may_hold(F.col("key"))).distinct()
        known = listed.withColumn("listed", F.lit(True)).unionByName(passing.withColumn("listed", F.lit(False)))
        left = stored(known.groupBy("key").agg(F.max("listed").alias("listed")), "filter-keys")
        while True:
            wrong = left.where(F.col("listed") == (len(self.levels) % 2 == 0))
            count = wrong.count()
            if not count:
                break
            self.levels.append(BloomFilter(wrong.select("key"), count, len(self.levels)))
            left = left.where((F.col("listed") == (len(self.levels) % 2 == 1)) | self.levels[-1].may_hold(F.col("key")))

    def holds(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.may_hold(key) & ~answer
        return answer


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a web address; empty if it has no ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def judged_addresses(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with the struct column ``judged``: host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict ('allow' or 'block').
    """
    rules = rules.where("host is not null and path is not null").select(
        F.lower("host").alias("host"), "path", (F.col("verdict") == "block").alias("block"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    host, path = address_parts(F.col(url_col))
    parts = pages.withColumns({"__host": host, "__path": path})
    labels = F.length("__host") - F.length(F.replace("__host", F.lit("."), F.lit(""))) + 1
    # every key that a rule could have here: as many labels of the host and characters of the path as some rule has
    keys = [F.when((F.col("__labels") >= s.labels) & (F.length("__path") >= s.chars) & (F.col("__host") != ""),
                   F.struct(F.substring_index("__host", ".", -s.labels).alias("host"), F.substring("__path", 1, s.chars).alias("path")))
            for s in shapes]
    keyed = parts.withColumn("__labels", labels).withColumn("__keys", F.array_compact(F.array(*keys)) if keys else F.lit(None).cast(
        "array<struct<host:string,path:string>>"))
    text = F.concat("host", "path").alias("key")
    corpus = keyed.select(F.explode("__keys").alias("k")).select(F.concat("k.host", "k.path").alias("key"))
    listed = FilterCascade(rules.select(text), corpus)
    blocked = FilterCascade(rules.where("block").select(text), rules.select(text))

    def rank(k: Column) -> Column:
        key = F.concat(k["host"], k["path"])
        return F.struct(F.length(key).alias("size"), F.length(k["host"]).alias("host"), key.alias("key"))

    fitting = F.filter(F.transform("__keys", rank), lambda k: listed.holds(k["key"]))
    ruled = keyed.withColumn("__rule", F.array_max(fitting)["key"])
    verdict = F.when(blocked.holds(F.col("__rule")), "block").otherwise("allow")
    judged = F.struct(F.col("__host").alias("host"), F.col("__path").alias("path"), F.col("__rule").alias("rule"), verdict.alias("verdict"))
    return ruled.withColumn("judged", judged).drop("__host", "__path", "__labels", "__keys", "__rule")
