"""Fingerprints of text versions that tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup sketch of the text's paragraph digests: every
digest is added to three of 48 cells, each with a count, the exclusive-or of its digests and
that of their check hashes. Subtracting two sketches cancels what the versions share. Cells
left with a single digest give it away; taking it out of its other cells uncovers more. If
that gets stuck, the versions differ in too much for the sketch, and larger ones follow:
digests are dealt over four times as many shares of 48 cells. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.session import materialize, release_shuffles

#: Each digest is in one cell of each of three parts of this many.
PART = 16
ROUNDS = 10
ATTEMPTS = 8
#: Sentences count as paragraphs, so that texts have enough of them to compare; one that is longer
#: than 600 characters, as in texts without punctuation, is cut after every 600.
SENTENCE_END = r"\n|(?<=[.!?:;]) +|(?<=\G(?s:.{600}))"


def paragraph_digests(text: Column) -> Column:
    """Digests of the different paragraphs of a text, which are its sentences."""
    return F.array_distinct(F.transform(F.split(text, SENTENCE_END, -1), lambda p: F.hash(p)))


def place_in(part: int | Column, digest: Column) -> Column:
    return F.call_function("shiftright", digest, F.lit(part) * 8).bitwiseAND(F.lit(PART - 1))


def check_of(digest: Column) -> Column:
    return F.hash(digest, F.lit(1))


def sketches(signed: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, cells`` of rows ``keys, digest, sign``; cells that cancel out are left out."""
    places = F.array(*[place_in(k, F.col("digest")) + k * PART for k in range(3)])
    cells = signed.select(*keys, "digest", "sign", F.explode(places).alias("cell")).groupBy(*keys, "cell").agg(
        F.sum("sign").cast("int").alias("count"),
        F.bit_xor("digest").alias("digest"),
        F.bit_xor(check_of(F.col("digest"))).alias("check"),
    )
    left = cells.where("count != 0 or digest != 0")
    return left.groupBy(*keys).agg(F.collect_list(F.struct("cell", "count", "digest", "check")).alias("cells"))


def peel(cells: Column) -> Column:
    """``taken``: recovered digests with the sign of their version; ``cells``: what is left if it gets stuck."""

    def without(cell: Column, found: Column) -> Column:
        return F.struct(
            cell["cell"].alias("cell"),
            (cell["count"] - found["sign"]).alias("count"),
            cell["digest"].bitwiseXOR(found["digest"]).alias("digest"),
            cell["check"].bitwiseXOR(check_of(found["digest"])).alias("check"),
        )

    def take(state: Column, found: Column) -> Column:
        def clean(cell: Column) -> Column:
            part, place = F.floor(cell["cell"] / PART).cast("int"), cell["cell"].bitwiseAND(F.lit(PART - 1))
            return F.aggregate(F.filter(found, lambda f: place_in(part, f["digest"]) == place), cell, without)

        rest = F.filter(F.transform(state["cells"], clean), lambda c: (c["count"] != 0) | (c["digest"] != 0))
        return F.struct(rest.alias("cells"), F.concat(state["taken"], found).alias("taken"))

    def turn(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1) & (c["check"] == check_of(c["digest"])))
        found = F.array_distinct(
            F.transform(pure, lambda c: F.struct(c["digest"].alias("digest"), c["count"].alias("sign")))
        )
        # An array of one binds the name, so that what was found is computed once.
        return F.get(F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, take(state, f)).otherwise(state)), F.lit(0))

    empty = F.array().cast("array<struct<digest:int,sign:int>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(cells.alias("cells"), empty.alias("taken")), turn)


def difference(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, only_left, only_right``: digests that one of two versions alone has, by peeling their sketches.

    ``pairs`` has ``keys``, unique together and never null, and the digests ``left`` and ``right``.
    Pairs whose sketch gets stuck are tried again with a larger one; should the last one fail too,
    their digests are compared one by one.
    """
    solved, stuck = None, pairs
    for attempt in range(ATTEMPTS):
        release_shuffles(pairs.sparkSession)
        stuck = stuck.repartition(*keys)  # all groups below are within a pair, so this is the only shuffle
        both = F.concat(
            F.transform("left", lambda d: F.struct(d.alias("digest"), F.lit(1).alias("sign"))),
            F.transform("right", lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("sign"))),
        )
        signed = stuck.select(*keys, F.inline(both))
        signed = signed.withColumn("share", F.pmod(F.xxhash64("digest", F.lit(attempt)), F.lit(4**attempt)))
        peeled = sketches(signed, [*keys, "share"]).select(*keys, peel(F.col("cells")).alias("peeled"))
        result = peeled.groupBy(*keys).agg(
            F.flatten(F.collect_list("peeled.taken")).alias("taken"), F.max(F.size("peeled.cells")).alias("cells_left")
        )
        again = [F.when(F.col("cells_left") > 0, F.col(side)).alias(side) for side in ("left", "right")]
        state = materialize(stuck.join(result, keys, "left").select(*keys, "taken", "cells_left", *again))
        left, right = F.filter("taken", lambda t: t["sign"] == 1), F.filter("taken", lambda t: t["sign"] == -1)
        done = state.where("coalesce(cells_left, 0) = 0").select(*keys, *sides(left["digest"], right["digest"]))
        solved = done if solved is None else solved.unionByName(done)
        stuck = state.where("cells_left > 0").select(*pairs.columns)
        if stuck.isEmpty():
            return solved
    return solved.unionByName(
        stuck.select(*keys, *sides(F.array_except("left", "right"), F.array_except("right", "left")))
    )


def sides(left: Column, right: Column) -> tuple[Column, Column]:
    none = F.array().cast("array<int>")
    return F.coalesce(left, none).alias("only_left"), F.coalesce(right, none).alias("only_right")


def likeness(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, likeness``: the share, 0 to 1, of both versions' paragraphs that the other has too."""
    total = F.size("left") + F.size("right")
    differing = difference(pairs, keys).select(*keys, (F.size("only_left") + F.size("only_right")).alias("differing"))
    return pairs.join(differing, keys).select(*keys, (1 - F.col("differing") / total).alias("likeness"))


def fingerprints(digests: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, fingerprint`` of rows ``keys, digests``: the sketch of 48 cells, in hexadecimal."""
    added = digests.select(*keys, F.explode("digests").alias("digest"), F.lit(1).alias("sign"))
    written = F.transform(
        F.array_sort("cells"), lambda c: F.concat(F.hex(c["cell"]), F.lit(":"), F.hex(c["count"]), F.lit(":"), F.right(F.lpad(F.hex(c["digest"]), 8, "0"), F.lit(8)))
    )
    return sketches(added, keys).select(*keys, F.lower(F.array_join(written, ",")).alias("fingerprint"))


def compare_versions(docs: DataFrame, text: str, edited: str, next: str) -> DataFrame:
    """Fingerprints of every text and its edited version, and how alike the text is to that and to the next one.

    The arguments name the columns with the three texts, of which none may be null. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next`` for every
    row, whatever ids the rows share or lack.
    """
    digests = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("key"),
            "doc_id",
            F.char_length(text).cast("long").alias("n_chars"),
            F.sha2(edited, 256).alias("edited_sha256"),
            *[paragraph_digests(F.col(c)).alias(name) for name, c in (("text", text), ("edited", edited), ("next", next))],
        )
    )
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col("text").alias("left"), F.col(k).alias("right")) for k in ("edited", "next")])
    alike = likeness(digests.select("key", F.inline(pairs)), ["key", "kind"])
    own = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("digests")) for k in ("text", "edited")])
    prints = fingerprints(digests.select("key", F.inline(own)).repartition("key"), ["key", "kind"])
    pick = lambda value, kind: F.max(F.when(F.col("kind") == kind, F.col(value)))
    alike = alike.groupBy("key").agg(pick("likeness", "edited").alias("near_edited"), pick("likeness", "next").alias("near_next"))
    prints = prints.groupBy("key").agg(pick("fingerprint", "text").alias("fingerprint"), pick("fingerprint", "edited").alias("edited_fingerprint"))
    return digests.select("key", "doc_id", "n_chars", "edited_sha256").join(prints, "key").join(alike, "key").drop("key")
