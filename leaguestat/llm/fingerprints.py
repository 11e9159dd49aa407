"""Fingerprints that tell how much of one text another contains.

A text's fingerprint keeps every five-word shingle hash below a fixed fraction
of the hash range.  It grows with the text, so the share of a short text
that a very long one contains can be read from the two fingerprints alone,
and the fingerprint of joined texts is the union of theirs.

Half of all hashes are kept, so n different shingles have none below the limit
with a chance of 1 in 2 ** n: under 1 in 1,000 from 14 words on.  The share of a
shorter text can be unknown.  A share of one half has a standard error of 0.05
for a text of 100 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_ONE_IN = 2
LIMIT = -(1 << 63) + (1 << 64) // KEPT_ONE_IN


def fingerprint(text: str | Column) -> Column:
    """Sorted kept hashes of a text's words in lower case.

    Fewer words than a shingle count as one.  A text none of whose hashes is
    below the limit keeps its smallest, so that only texts without words,
    empty and null ones included, have an empty fingerprint.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.transform(F.array(words), _kept_hashes)[0]


def _kept_hashes(words: Column) -> Column:
    """``words`` is bound by a lambda, so the text is split once."""
    runs = F.transform(words, lambda word, k: F.xxhash64(word, *[F.get(words, k + n) for n in range(1, SHINGLE_WORDS)]))
    whole = F.slice(runs, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.least(F.size(words), F.lit(1))))
    return F.transform(F.array(whole), lambda hashes: F.transform(
        F.array(F.filter(hashes, lambda h: h < LIMIT)), lambda low: F.when(F.size(low) > 0, F.array_sort(
            F.array_distinct(low))).when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(low))[0])[0]


def containment(one: str | Column, other: str | Column) -> Column:
    """Share of the smaller fingerprint that the other holds, 0 to 1; two empty ones are alike.

    Null if it cannot be told: a hash above the limit is kept only for want of
    lower ones, so its absence from the other fingerprint says nothing.
    """
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    smaller = F.least(F.size(one), F.size(other))
    unknown = (F.greatest(F.get(one, F.lit(0)), F.get(other, F.lit(0))) >= LIMIT) & ~F.arrays_overlap(one, other)
    return F.when((smaller > 0) & unknown, F.lit(None)).when(
        smaller > 0, F.size(F.array_intersect(one, other)) / smaller).otherwise(
        (F.size(one) == F.size(other)).cast("double"))


def compare_versions(table: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, and what fingerprints say about text, edited and following.

    ``near_edited`` and ``near_next`` are how much the text's fingerprint and
    that of the edited or following text have in common, 0 to 1.  Where two short
    texts' fingerprints cannot tell, they are 0 and ``edited_told`` or
    ``next_told`` is false.
    """
    # Made in one step, so that each text is split once.
    prints = F.explode(F.array(F.struct(fingerprint("text").alias("own"), fingerprint("following").alias("following"),
                                        fingerprint("edited").alias("changed"))))
    near = table.select(*keep, prints.alias("_p")).select(*keep, "_p.*").select(
        *keep, "own", "changed", containment("own", "changed").alias("_edited"), containment("own", "following").alias("_next"))
    return near.select(*keep, as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
                       F.coalesce("_edited", F.lit(0.0)).alias("near_edited"), F.coalesce("_next", F.lit(0.0)).alias("near_next"),
                       F.col("_edited").isNotNull().alias("edited_told"), F.col("_next").isNotNull().alias("next_told"))


def as_text(prints: str | Column) -> Column:
    """A fingerprint as hexadecimal text, 16 characters per hash."""
    return F.array_join(F.transform(prints, lambda h: F.lpad(F.hex(h), 16, "0")), "")
