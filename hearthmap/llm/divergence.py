"""How far the sources of a language differ in their words.

The words in at least a few documents of a language are its vocabulary. Every
source gives each of them a smoothed share of its own words. Two sources are
compared over the whole vocabulary, and each source with its language word by
word, by the squared difference of the shares over the share expected. All
shares are whole billionths, so results are exact.

The vocabulary is dealt into buckets of bounded size. Texts are tallied where
they lie, and the tallies of a bucket stream through a transducer that was
built from the bucket's sorted terms: it drops unknown terms and turns the
others into numbers in alphabetical order, which all later steps use.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmap.llm.transducer import Transducer
from hearthmap.operators.ranking import with_positions
from hearthmap.session import run_folder

#: A term is kept if at least this many documents of its language have it.
MIN_DOCS = 3

#: Terms reported of each source.
TOP_TERMS = 200

#: Vocabulary terms in a bucket, about.
BUCKET_TERMS = 20_000

#: Terms of a bucket that travel together.
LIST_TERMS = 200

#: Distinct terms that a task tallies before it passes them on.
TALLY_TERMS = 1_000_000

#: Characters split into terms at a time, so that a very long text needs little memory.
SPAN = 1 << 20

_OTHER = bytes(b for b in range(128) if not chr(b).isalpha())
_TO_TERMS = bytes.maketrans(_OTHER + bytes(range(65, 91)), b" " * len(_OTHER) + bytes(range(97, 123)))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists: runs of ASCII letters, lower-cased, and of all non-ASCII characters."""
    text = text.translate(_TO_TERMS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SPAN) if start + SPAN < len(text) else -1
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def tally(docs: DataFrame, once_per_document: bool, as_rows: Callable[[Counter], Iterator[dict]], schema: str) -> DataFrame:
    """Partial counts of terms by ``lang`` and ``source``, or of the documents that have them.

    ``as_rows`` turns counts into columns, which ``schema`` names.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in counts.items():
                for columns in as_rows(terms):
                    size = len(next(iter(columns.values())))
                    yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, size), "source": pa.repeat(source, size), **columns})
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = counts[lang, source]
                if once_per_document:
                    terms.update(set().union(*terms_of(text)))
                else:
                    for some in terms_of(text):
                        terms.update(some)
            if sum(map(len, counts.values())) > TALLY_TERMS:
                yield from passed_on()
        yield from passed_on()

    return docs.mapInArrow(counted, f"lang string, source string, {schema}")


def vocabulary(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``ordinal`` of all terms in enough documents, in order of language and bytes."""

    def as_rows(terms: Counter) -> Iterator[dict]:
        yield {"term": pa.array(terms, pa.binary()), "n": pa.array(terms.values(), pa.int64())}

    seen = tally(docs.withColumn("source", F.lit("")), True, as_rows, "term binary, n long")
    kept = seen.groupBy("lang", "term").agg(F.sum("n").alias("docs")).where(F.col("docs") >= MIN_DOCS)
    return with_positions(kept.select("lang", "term"), [F.col("lang"), F.col("term")], "ordinal", kind="bigint")


def recount(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``ordinal`` of a vocabulary by ``lang`` and ``source``."""
    buckets = terms.count() // BUCKET_TERMS + 1

    def as_rows(terms: Counter) -> Iterator[dict]:
        """Lists of up to ``LIST_TERMS`` terms of one bucket."""
        bucket = np.fromiter(map(crc32, terms), np.int64, len(terms)) % buckets
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        first = np.searchsorted(bucket, bucket)
        cuts = np.flatnonzero((np.arange(len(bucket)) - first) % LIST_TERMS == 0)
        offsets = pa.array([*cuts, len(bucket)], pa.int32())
        columns = {"terms": pa.array(terms, pa.binary()), "counts": pa.array(terms.values(), pa.int64())}
        yield {"bucket": pa.array(bucket[cuts])} | {c: pa.ListArray.from_arrays(offsets, values.take(order)) for c, values in columns.items()}

    counted = tally(docs, False, as_rows, "bucket long, terms array<binary>, counts array<long>")
    known = terms.select("lang", F.pmod(F.crc32("term"), F.lit(buckets)).alias("bucket"), F.array("term").alias("terms"), "ordinal")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each language and bucket come its terms, in order, then the counts of each source."""
        place, words, ordinals, transducer = None, [], [], None
        source, totals = None, None

        def total() -> Iterator[pa.RecordBatch]:
            if totals is not None:
                used = np.flatnonzero(totals)
                names = [pa.repeat(name, len(used)) for name in (place[1], source)]
                yield pa.record_batch([*names, pa.array(numbers[used]), pa.array(totals[used])], ["lang", "source", "ordinal", "n"])

        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("bucket", "lang", "source")), strict=True))
            start = 0
            for key, rows in groupby(keys):
                part = batch.slice(start, size := len(list(rows)))
                start += size
                if key != (*(place or (None, None)), source):
                    yield from total()
                    totals = None
                if key[:2] != place:
                    place, words, ordinals, transducer = key[:2], [], [], None
                source = key[2]
                if source is None:
                    words += part["terms"].flatten().to_pylist()
                    ordinals += part["ordinal"].to_pylist()
                    continue
                if transducer is None:
                    transducer, numbers = Transducer(words), np.array(ordinals, np.int64)
                if totals is None:
                    totals = np.zeros(len(numbers), np.int64)
                found = transducer.ordinals(part["terms"].flatten())
                np.add.at(totals, found[found >= 0], part["counts"].flatten().to_numpy()[found >= 0])
        yield from total()

    rows = known.unionByName(counted, allowMissingColumns=True).repartition("bucket")
    placed = rows.sortWithinPartitions("bucket", "lang", F.col("source").asc_nulls_first(), "ordinal")
    return placed.mapInArrow(numbered, "lang string, source string, ordinal long, n long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term that occurs ``n`` times, in billionths, smoothed by one occurrence of each term."""
    total = total + terms
    exact = F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)"), total.cast("decimal(19,0)"))
    return 1 + F.when(n < 9 * 10**9, F.call_function("div", (n + 1) * 10**9, total)).otherwise(exact)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit(docs: DataFrame) -> DataFrame:
    """Differences of sources: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    ``docs`` has ``text``, ``lang`` and ``source``; NULLs count as empty texts.
    Part ``pair`` compares a source with each other source of its language, part
    ``term`` has the terms that it uses more than its language does, up to
    ``TOP_TERMS``. Both are ranked by value; ties go to the item that comes first
    in order of bytes. Every source of a language appears, with or without terms.
    Repeated rows count each time.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    vocabulary(docs).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    recount(docs, terms).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    per_lang = docs.select("lang").distinct().join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(per_lang, "lang").na.fill(0)
    unused = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    groups.withColumn("unused", unused).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return _pairs(groups, counts).unionByName(_terms(groups, counts, terms))


def _pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Each source against each other source of its language, over all terms.

    Most terms are missing in most sources and then have the same share, so
    terms are summed by their number of occurrences as if the other source did
    not have them. Only terms that both have are looked at one by one. Shares
    add up to a billion and at most one for each term, which keeps every sum of
    distances below 2^63 for vocabularies of up to a billion terms.
    """
    p0, q0, p, q = (F.col(c) for c in ("p0", "q0", "p", "q"))
    keys = ["lang", "source", "item"]
    sides = groups.where("terms > 0").withColumn("p0", F.col("unused"))
    others = sides.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"), F.col("used").alias("other_used"))
    pairs = sides.join(others, "lang").where("source <> item").select(*keys, "terms", "used", "other_used", "p0", "q0")

    def shared(rows: DataFrame) -> DataFrame:
        return rows.join(sides, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))

    alike = shared(counts.groupBy("lang", "source", "n").agg(F.count("*").alias("times"))).select("lang", "source", "p", "times")
    one = shared(counts).select("lang", "source", "ordinal", "p", "p0")
    two = one.select("ordinal", F.col("source").alias("item"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    parts = [
        (pairs, (F.col("terms") - F.col("used") - F.col("other_used")) * _distance(p0, q0)),
        (pairs.join(alike, ["lang", "source"]), F.col("times") * _distance(p, q0)),
        (pairs.join(alike.toDF("lang", "item", "q", "times"), ["lang", "item"]), F.col("times") * _distance(p0, q)),
        (one.join(two, "ordinal").where("source <> item"), _distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)),
    ]
    sums = [rows.groupBy(*keys).agg(F.sum(value).alias("value")) for rows, value in parts]
    values = reduce(DataFrame.union, sums).groupBy(*keys).agg(F.sum("value").alias("value"))
    wordless = groups.where("terms = 0").select("lang", "source")
    equal = wordless.join(wordless.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("bigint"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.unionByName(equal).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))


def _terms(groups: DataFrame, counts: DataFrame, terms: DataFrame) -> DataFrame:
    """The terms that set each source apart from its language."""
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    expected = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n")).join(langs, "lang")
    shares = counts.join(groups, ["lang", "source"]).join(expected, ["lang", "ordinal"]).select(
        "lang",
        "source",
        "ordinal",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    more = shares.where("p > q").withColumn("value", _distance(F.col("p"), F.col("q")))
    top = more.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)
    return top.join(terms.select("ordinal", F.decode("term", "UTF-8").alias("item")), "ordinal").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank"
    )
