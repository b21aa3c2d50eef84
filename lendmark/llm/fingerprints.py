"""Document fingerprints from closed syncmers of words.

Of every ``SPAN`` words in a row, those are anchors whose least word (by hash) stands
first or last.  Whether words are an anchor depends on nothing around them, so two texts
that share a passage share its anchors, wherever it stands.  The fingerprint keeps all
anchors and where they stand, so that a short passage shared by long texts shows too and
the shared parts can be lined up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmark.llm.staging import with_values

SPAN = 6


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a column ``name``: ``hashes`` of all anchors in the order of the text, and their ``places``.

    A place is the number of the anchor's first word; words are runs without white space.  A
    text of fewer than ``SPAN`` words has one anchor, all its words; an empty or null text has
    none.  A column of the same ``name`` is replaced, all others stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != name]).alias("row")
    words = F.filter(F.split(F.col(f"`{text}`"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    none = F.array().cast("array<bigint>")
    hashed = with_values(docs.select(row, F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), none).alias("hashed")), words=F.col("hashed"))
    n = F.size("words")

    def is_anchor(i: Column) -> Column:
        own = [F.get("words", i + j) for j in range(SPAN)]
        return F.least(own[0], own[-1]) <= F.least(*own[1:-1])

    places = F.when(n >= SPAN, F.filter(F.sequence(F.lit(0), n - SPAN), is_anchor)).when(n > 0, F.array(F.lit(0))).otherwise(F.array().cast("array<int>"))
    placed = with_values(hashed, places=places)
    several = F.transform("places", lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(SPAN)]))
    hashes = F.when(n >= SPAN, several).when(n > 0, F.array(F.xxhash64("words"))).otherwise(none)
    return placed.select("row.*", F.struct(hashes.alias("hashes"), "places").alias(name))


def _steps(fingerprint: str) -> Column:
    """Each anchor together with the distance to the next one."""
    hashes, places = F.col(fingerprint)["hashes"], F.col(fingerprint)["places"]
    following = F.slice(places, 2, F.greatest(F.size(places), F.lit(1)))
    distances = F.zip_with(places, following, lambda a, b: b - a)
    return F.zip_with(hashes, distances, lambda x, distance: F.xxhash64(x, distance))


def likeness(a: str, b: str) -> Column:
    """Share of anchors that two texts have in common, from 0 to 1; 1 if both have none.

    An anchor counts as common if the next one is equally far away in both texts, so words
    put in or taken out between anchors count against the texts.
    """
    left, right = _steps(a), _steps(b)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(left, right)).cast("double"), F.size(F.array_union(left, right))), F.lit(1.0))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string, ``hash@word`` for each anchor."""
    pair = lambda x, at: F.concat_ws("@", F.lower(F.hex(x)), at.cast("string"))
    return F.array_join(F.zip_with(F.col(fingerprint)["hashes"], F.col(fingerprint)["places"], pair), ",")


def edit_report(docs: DataFrame) -> DataFrame:
    """How alike a document's fingerprint is to that of its edited text and of the next document.

    ``docs`` has ``doc_id``, ``text``, ``edited`` and ``next_text``.
    """
    compared = docs
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "next")):
        compared = with_fingerprint(compared, text, name)
    return compared.select(
        "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )
