"""Near-duplicate documents: Jaccard similarity of word shingles at or above a threshold.

The document-by-shingle incidence matrix is multiplied with itself block by
block, keeping only what can still matter:

1. Documents with equal shingle sets form one class; only classes are compared.
2. Only shingles that two classes share, and that lie early enough in a common
   order (rarest first), can start a link.  Everything later is implied by the
   set sizes: two sets with similarity ``t`` miss at most ``(1 - t) * size`` of
   each other's members.  A first pass over a quarter of all shingles leaves the
   classes that may have a partner, a second one takes all shingles of those.
3. Products run over one shingle's column at a time, and a pair is dropped as
   soon as its sizes and the places of the shared shingle bound its overlap
   below the threshold.
4. What remains is decided on the full sets.

A large group of near copies is first tied to one centre each, then only pairs
from groups that are still apart are compared, so a group of ``n`` copies costs
about ``n`` comparisons.  Every decision is exact, up to clashes of 64-bit
shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmark.operators.components import connected_components
from lendmark.llm.textscan import blocks, mix, shingle_sets

# Shingles with a hash below this are indexed for every document: a quarter of them.
INDEXED_BELOW = 1 << 62
# Size of the table of id hashes that thins the documents before they are shuffled.
FILTER_BITS = 20


def near_duplicates(docs: DataFrame, *, percent: int = 80, words: int = 5) -> DataFrame:
    """``docs`` by ``doc_id`` with ``n_shingles`` and ``component_id``, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    split at white space and ASCII letters lower-cased.  Documents link when their
    shingle sets overlap in at least ``percent`` of their union; ``component_id`` is
    the smallest ``doc_id`` reachable by links.  Documents without words (empty,
    blank or null texts) have no shingles and link with nothing.  Rows repeating a
    ``doc_id`` are the same document.  A null ``doc_id`` gets a null component.
    """
    docs = docs.select("doc_id", "text")
    sets = docs.mapInArrow(_summaries(words), "doc_id bigint, n_shingles bigint, n_indexed bigint, key_a bigint, key_b bigint")
    sets = sets.checkpoint()
    key = ["n_shingles", "key_a", "key_b"]
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("class"), F.first("n_indexed").alias("indexed")
    )
    members = sets.select("doc_id", *key).where("doc_id is not null").distinct().join(classes, key).select(
        "doc_id", "class", F.col("n_shingles").alias("n"), "indexed"
    )
    starts = _indexed_starts(docs, members, percent, words).checkpoint()
    full = _full_sets(docs, _with_company(starts).select("class").distinct().checkpoint(), words).checkpoint()
    entries = full.select("class", F.size("grams").alias("n"), F.size("grams").alias("indexed"), F.explode("grams").alias("gram"))
    starts = _with_company(_link_starts(entries, F.lit(False), percent).checkpoint())

    links = _verified(_to_centres(starts, percent), full, percent).checkpoint()
    groups = connected_components(links)
    apart = _pairs_apart(starts, groups, percent)
    links = links.union(_verified(apart, full, percent))
    # A doc_id that repeats with different texts ties its classes together.
    links = links.union(members.where("doc_id <> class").select(F.col("doc_id").alias("a"), F.col("class").alias("b")))
    groups = connected_components(links)
    return (
        sets.join(groups, sets.doc_id == groups.id, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **limits: int) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the smallest ``doc_id`` stays.

    Most documents are recognised as kept where they are read, by the hash of their id,
    so few texts are shuffled.
    """
    copies = near_duplicates(docs, **limits).where("component_id <> doc_id").select("doc_id").distinct().checkpoint()
    buckets = F.broadcast(copies.select(_bucket("doc_id").alias("_bucket")).distinct())
    other = docs.join(buckets, _bucket("doc_id") == F.col("_bucket"), "left_anti")
    near = docs.join(buckets, _bucket("doc_id") == F.col("_bucket"), "left_semi")
    return other.union(near.join(copies.withColumnRenamed("doc_id", "_copy"), F.col("doc_id") == F.col("_copy"), "left_anti"))


def _bucket(column: str) -> Column:
    """A hash of an id with few enough values that a table of all of them can be broadcast."""
    return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS)).cast("int")


def _prefix(n: int, percent: int) -> int:
    """How many shingles of a set, in any common order, a similar set must meet."""
    return n - (n * percent + 99) // 100 + 1


def _summaries(words: int):
    """Per document: the size of its shingle set, how many are indexed, and a 128-bit key of the set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, texts in blocks(batch["text"]):
                for grams in shingle_sets(texts, words):
                    keys = grams.sum(dtype=np.uint64), mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                    rows.append((len(grams), np.searchsorted(grams, np.uint64(INDEXED_BELOW)), *np.array(keys, np.uint64).view(np.int64)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *map(pa.array, columns)], ["doc_id", "n_shingles", "n_indexed", "key_a", "key_b"]
            )

    return scan


def _incidence(words: int, percent: int):
    """(shingle, document) entries that may start a link: the indexed quarter, and more of short texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch["text"]):
                found = []
                for grams in shingle_sets(texts, words):
                    found.append(grams[: max(np.searchsorted(grams, np.uint64(INDEXED_BELOW)), _prefix(len(grams), percent) if len(grams) else 0)])
                ids = np.repeat(np.arange(at, at + len(texts)), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), batch["doc_id"].cast(pa.int64()).take(pa.array(ids))], ["gram", "doc_id"]
                )

    return scan


def _indexed_starts(docs: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Link starts as far as the indexed quarter of all shingles tells.

    A document has one entry per shingle, so even a shingle in every document is
    a small share of the entries; finding the shared ones needs no more than each
    entry's neighbours in sorted order.
    """
    entries = docs.where("doc_id is not null").mapInArrow(_incidence(words, percent), "gram bigint, doc_id bigint")
    beside = Window.partitionBy("gram").orderBy("doc_id")
    shared = entries.select(
        "gram", "doc_id", F.coalesce(F.lag("doc_id").over(beside), F.lead("doc_id").over(beside)).isNotNull().alias("shared")
    ).where("shared").drop("shared")
    by_class = shared.join(members, "doc_id").select("gram", "class", "n", "indexed").distinct()
    return _link_starts(by_class, ~F.col("gram").between(0, INDEXED_BELOW - 1), percent)


def _link_starts(entries: DataFrame, outside: Column, percent: int) -> DataFrame:
    """(gram, class, n, place): shared shingles among the first of each class, rarest first.

    ``entries`` holds each class's ``indexed`` shingles, or those of them that others
    share; shingles ``outside`` the index come after them.
    """
    counts = entries.groupBy("gram").agg(F.count("*").alias("held_by")).where("held_by > 1")
    shared = entries.join(counts, "gram").withColumn("outside", outside)
    order = Window.partitionBy("class").orderBy("outside", F.when(~F.col("outside"), F.col("held_by")), "gram")
    n_shared = F.sum(F.when(F.col("outside"), 0).otherwise(1)).over(Window.partitionBy("class"))
    # Indexed shingles that nobody shares are the rarest and come first.
    placed = shared.withColumn("place", F.row_number().over(order) - 1 + F.col("indexed") - n_shared)
    return placed.where(F.col("place") <= F.floor((100 - percent) * F.col("n") / 100)).select("gram", "class", "n", "place")


def _with_company(starts: DataFrame) -> DataFrame:
    """The starts that another class has as well."""
    counts = starts.groupBy("gram").agg(F.count("*").alias("held_by")).where("held_by > 1")
    return starts.join(counts, "gram").drop("held_by")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two classes can be similar if this is the first shingle they share."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    overlap = F.least(n_a - F.col(f"{a}.place"), n_b - F.col(f"{b}.place"))
    return (100 + percent) * overlap >= percent * (n_a + n_b)


def _to_centres(starts: DataFrame, percent: int) -> DataFrame:
    """One pair (a, b) per class: the centre that most of its shared shingles name."""
    centres = starts.groupBy("gram").agg(F.min(F.struct("class", "n", "place")).alias("c"), F.count("*").alias("held_by"))
    centres = centres.where("held_by > 1").select("gram", "c.*")
    named = starts.alias("x").join(centres.alias("c"), "gram").where(F.col("x.class") > F.col("c.class")).where(_may_link("x", "c", percent))
    named = named.groupBy(F.col("x.class").alias("a"), F.col("c.class").alias("b")).count()
    best = named.groupBy("a").agg(F.max(F.struct("count", -F.col("b"))).alias("best"))
    return best.select("a", (-F.col("best.col2")).alias("b"))


def _pairs_apart(starts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes that may be similar and are not connected yet."""
    placed = starts.join(groups, F.col("class") == F.col("id"), "left").select(starts["*"], F.coalesce("component", "class").alias("group"))
    mixed = placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("gram")
    placed = placed.join(mixed, "gram")
    x, y = placed.alias("x"), placed.alias("y")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") > F.col("y.group")) & _may_link("x", "y", percent)
    return x.join(y, apart).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(class, grams): whole shingle sets of the ``wanted`` classes.

    A table of id hashes, of fixed size, first drops most other documents where
    they are read, so that few texts are shuffled.
    """
    buckets = wanted.select(_bucket("class").alias("bucket")).distinct()
    near = docs.withColumn("bucket", _bucket("doc_id")).join(F.broadcast(buckets), "bucket", "left_semi").select("doc_id", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch["text"]):
                found = [x.view(np.int64) for x in shingle_sets(texts, words)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), lists], ["class", "grams"])

    full = near.join(wanted, F.col("doc_id") == F.col("class"), "left_semi").mapInArrow(scan, "class bigint, grams array<bigint>")
    return full.dropDuplicates(["class"])


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar."""
    a, b = full.select(F.col("class").alias("a"), F.col("grams").alias("grams_a")), full.select(F.col("class").alias("b"), F.col("grams").alias("grams_b"))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    similar = (100 + percent) * both >= percent * (F.size("grams_a") + F.size("grams_b"))
    return pairs.join(a, "a").join(b, "b").where(similar).select("a", "b")
