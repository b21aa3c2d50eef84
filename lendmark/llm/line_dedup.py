"""Passages repeated across documents, found by windows of three lines or sentences and cut out.

A text is cut into parts at line ends and behind sentences.  Every three parts in a row form
a window (parts without words are skipped).  Of the windows found more than once in the
collection, the first occurrence stays: lowest ``doc_id``, then position.  What lies under
the later occurrences is merged into runs, and runs long enough to be a passage are removed.

Long stretches without sentence ends are cut once more, behind words that end in certain
letters.  Where they are cut depends on nothing around them, so their copies are cut alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmark.llm.staging import stored, with_values

SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
PART_END = r"(?<=\n|[.!?][\x20\t])"
LONG_PART = 200  # bytes
INNER_END = r"(?<=[dlry357][\x20\t])"
WINDOW = 3


def _parts(text: Column) -> Column:
    """The parts of a text; put together they are the text again."""
    short = lambda part: F.when(F.octet_length(part) > LONG_PART, F.split(part, INNER_END)).otherwise(F.array(part))
    return F.flatten(F.transform(F.split(text, PART_END), short))


def _hash(part: Column) -> Column:
    return F.xxhash64(F.btrim(part, F.lit(SPACES)))


def _window(hashes: str, at: Column) -> Column:
    return F.xxhash64(*[F.get(hashes, at + i) for i in range(WINDOW)])


def _windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, window, at, again)``: each window's hash, its first part, and whether the text has it before."""
    hashes = F.filter(F.transform(_parts(F.col("text")), _hash), lambda x: x != F.xxhash64(F.lit("")))
    hashed = with_values(docs.select("doc_id", "text"), hashes=hashes).where(F.size("hashes") >= WINDOW)
    windows = F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.struct(_window("hashes", i).alias("window"), i.alias("at")))
    # In order of the hash, a window that the text repeats stands right behind itself.
    ordered = with_values(hashed.select("doc_id", "hashes"), ordered=F.array_sort(windows))
    again = lambda x, i: (i > 0) & (F.get("ordered", F.greatest(i - 1, F.lit(0)))["window"] == x["window"])
    return ordered.select("doc_id", F.inline(F.transform("ordered", lambda x, i: F.struct(x["window"], x["at"], again(x, i).alias("again")))))


def _runs(places: str) -> Column:
    """First and last of every run of whole numbers in an array."""
    first = F.sort_array(F.array_except(places, F.transform(places, lambda i: i + 1)))
    last = F.sort_array(F.array_except(places, F.transform(places, lambda i: i - 1)))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def drop_repeated_passages(docs: DataFrame, *, words: int = 30, lines: int = 3, keep_emptied: bool = True) -> DataFrame:
    """``row`` (the input row, with the passages cut from its ``text``) and ``n_removed``, the parts cut.

    ``docs`` needs ``doc_id`` and ``text``; all columns come back inside ``row``, so no name
    can clash.  A run of repeated parts is cut if it has at least ``words`` words or ``lines``
    whole lines.  Parts compare without white space around
    them.  If only white space would be left, the text becomes empty; without
    ``keep_emptied``, such rows are dropped.  Texts of fewer than three parts, empty and null
    texts, and rows without a ``doc_id`` stay as they are.  Rows that share a ``doc_id`` are
    one document: none loses what another one of them has.
    """
    windows = stored(_windows(docs), "windows")
    # One row per document and window; copies of a hot window are counted before they are shuffled.
    first = windows.where("not again").groupBy("window").agg(F.min("doc_id").alias("first"), F.count("*").alias("times")).where("times > 1")
    # Stored, so that Spark can split a hot window's rows among tasks in the join.
    first = stored(first.select("window", "first"), "repeated_windows")
    later = windows.join(first, "window").where(F.col("doc_id") > F.col("first")).select("doc_id", "window", "at")
    later = later.union(windows.where("again").select("doc_id", "window", "at"))
    gone = later.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("window", "at")).alias("gone"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(gone, F.col("row.doc_id") == F.col("id"), "left").select("row", "gone")
    found = F.col("gone").isNotNull()
    split = with_values(joined, parts=F.when(found, _parts(F.col("row.text"))))
    spots = F.filter(F.transform("parts", lambda x, i: F.when(F.btrim(x, F.lit(SPACES)) != "", i)), lambda i: i.isNotNull())
    split = with_values(split, spots=spots)
    split = with_values(split, hashes=F.transform("spots", lambda i: _hash(F.get("parts", i))))
    # Another text of the same doc_id may have other windows at these places.
    own = F.filter("gone", lambda x: x["window"] == _window("hashes", x["at"]))
    covered = F.array_distinct(F.flatten(F.transform(own, lambda x: F.sequence(x["at"], x["at"] + WINDOW - 1))))
    split = with_values(split, covered=covered)

    def is_passage(run: Column) -> Column:
        ends_line = lambda i: F.get("parts", F.get("spots", i)).endswith("\n") | (F.get("spots", i) == F.size("parts") - 1)
        inside = F.transform(F.sequence(run["first"], run["last"]), lambda i: F.get("parts", F.get("spots", i)))
        begins_inside = (run["first"] > 0) & ~ends_line(F.greatest(run["first"] - 1, F.lit(0)))
        whole_lines = F.size(F.filter(F.sequence(run["first"], run["last"]), ends_line)) - begins_inside.cast("int")
        return (F.regexp_count(F.array_join(inside, " "), F.lit(WORD)) >= words) | (whole_lines >= lines)

    cut = F.flatten(F.transform(F.filter(_runs("covered"), is_passage), lambda run: F.slice("spots", run["first"] + 1, run["last"] - run["first"] + 1)))
    split = with_values(split, cut=cut)
    left = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "cut"), lambda i: F.get("parts", i)), "")
    some = F.size("cut") > 0
    result = with_values(
        split, text=F.when(found & some, F.when(F.btrim(left, F.lit(SPACES)) == "", "").otherwise(left)),
        n_removed=F.when(found, F.size("cut")).otherwise(0),
    )
    if not keep_emptied:
        result = result.where("text is null or text <> ''")
    row = F.when(F.col("text").isNull(), F.col("row")).otherwise(F.col("row").withField("text", F.col("text")))
    return result.select(row.alias("row"), "n_removed")
