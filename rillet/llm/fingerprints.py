"""Document fingerprints: all shingle hashes below a fixed threshold, in SQL functions only.

The threshold is the same for every text, so a fingerprint grows with its text, fingerprints of
parts merge into that of the whole, and a short text's likeness to a long one and its containment in it
can be estimated. Three quarters of all hashes lie below it: texts of a dozen words then
still keep most of their few shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Hashes are signed 64-bit numbers; this leaves three quarters of them below.
THRESHOLD = 1 << 62


def _below(hashes: str) -> str:
    """SQL for the kept ones of an array of distinct hashes: those below the threshold, or the smallest if there are none."""
    return (f"transform(array({hashes}), hs -> if(array_min(hs) < {THRESHOLD}L, filter(hs, h -> h < {THRESHOLD}L), "
            "slice(hs, 1, 1)))[0]")


def sketch(text: str) -> Column:
    """Sorted distinct hashes below the threshold of the five-word shingles of a text column (A-Z and a-z differ).

    A text of fewer words is one shingle; null counts as empty. Only texts without words have an empty sketch.
    """
    words = f"filter(split(coalesce({text}, ''), '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w != '')"
    parts = ", ".join(f"get(ws, i + {k})" for k in range(SHINGLE_WORDS))
    hashes = (f"transform(array({words}), ws -> if(size(ws) = 0, array(), "
              f"transform(sequence(0, greatest(size(ws) - {SHINGLE_WORDS}, 0)), i -> xxhash64({parts}))))[0]")
    return F.expr(_below(f"sort_array(array_distinct({hashes}))"))


def merged(a: str, b: str) -> Column:
    """The sketch of all shingles of two texts, from their sketch columns."""
    return F.expr(_below(f"sort_array(array_union({a}, {b}))"))


def fingerprint(kept: str) -> Column:
    """A sketch column as text: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of the texts of two sketch columns; 1 for two texts without words."""
    both = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - both
    return F.when(union == 0, 1.0).otherwise(both / union)


def containment(a: str, b: str) -> Column:
    """Estimated share of the smaller text's shingles that the other one contains; 0 where one has no words."""
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.least(F.size(a), F.size(b)), F.lit(0)), F.lit(0.0))


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike ``text`` is to ``edited`` and to ``following``.

    ``texts`` holds ``doc_id`` and these three text columns. One row per row comes back, repeated rows and null ids
    too; null texts count as empty, and other columns are ignored. ``contains_next`` is the
    share of the shorter of ``text`` and ``following`` that the other one contains.
    """
    texts = texts.select("doc_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "following")])
    kept = texts.select("*", *[sketch(c).alias(f"{c}_kept") for c in ("text", "edited", "following")])
    return kept.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint("text_kept").alias("fingerprint"), fingerprint("edited_kept").alias("edited_fingerprint"),
                       likeness("text_kept", "edited_kept").alias("near_edited"),
                       likeness("text_kept", "following_kept").alias("near_next"),
                       containment("text_kept", "following_kept").alias("contains_next"))
