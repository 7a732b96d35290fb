"""Line dedup by a log-template tree: recurring lines go even where a field in them varies.

A line takes a fixed path through the tree: its number of words, its first two words, then
the other words with one third of them left open. Words with digits count as variable
everywhere, unless they are more than a third of the line: then they are its content, as in a
row of figures, and the line is taken as it is written. A line of many words so has three
templates, each open in another third, and two lines share one if they differ only there. All
steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.llm.corpus import document_key, text_digest, with_key, with_text
from launchlift.session import materialize

LEADING = 2
OPEN_PARTS = 3
VARIABLE = r"\S*[0-9]\S*"
#: A line of one or two words stands for itself from this many bytes on: 12 Latin letters, or 4 Chinese
#: characters. A shorter one says too little by itself and is taken together with the next line and the last.
ALONE_BYTES = 12


def template_keys(words: Column, line: Column, around: Column) -> Column:
    """Hashes of the templates of a line, given as its words and as written in lower case.

    Lines of under nine words have one template without an open part: too few words would
    be left to tell them from chance. Lines of under three words, as are most in scripts without
    spaces, have themselves as their template, digits included, and very short ones themselves with
    either neighbour (``around``). Blank lines have none.
    """
    n = F.size(words)
    lead, rest = F.slice(words, 1, LEADING), n - LEADING
    keys = []
    for part in range(OPEN_PARTS):
        start = F.floor(rest * part / OPEN_PARTS).cast("int")
        end = F.floor(rest * (part + 1) / OPEN_PARTS).cast("int")
        before = F.slice(words, F.lit(LEADING + 1), start)
        after = F.slice(words, end + LEADING + 1, rest - end)
        keys.append(F.xxhash64(n, lead, F.lit(part), before, after))
    variable = n - F.size(F.array_remove(words, "0"))
    return (
        F.when(n == 0, F.array().cast("array<bigint>"))
        .when((n < 3) & (F.octet_length(line) < ALONE_BYTES), F.transform(around, lambda pair: F.xxhash64(F.lit("pair"), pair)))
        .when((n < 3) | (variable * OPEN_PARTS > n), F.array(F.xxhash64(line)))
        .when(n < 9, F.array(F.xxhash64(n, words)))
        .otherwise(F.array(*keys))
    )


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_templates(text: Column) -> Column:
    """For every line of a text the hashes of its templates."""
    lower = F.lower(text)
    masked = F.regexp_replace(lower, VARIABLE, "0")
    words = F.transform(lines_of(masked), lambda line: F.filter(F.split(line, r"\s+"), lambda w: w != ""))
    lines = F.transform(lines_of(lower), lambda line: F.btrim(line, F.lit(" \t\r")))

    def keys(pair: Column, i: Column) -> Column:
        beside = lambda first: F.slice(pair["all"], first + 1, 2)
        pairs = F.filter(F.array(F.when(i > 0, beside(i - 1)), beside(i)), lambda p: (F.size(p) == 2) & ~F.array_contains(p, ""))
        return template_keys(pair["words"], F.get(pair["all"], i), pairs)

    return F.transform(words, lambda w, i: keys({"words": w, "all": lines}, i))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 2) -> DataFrame:
    """``docs`` with its own columns, less every line whose template recurs across documents.

    A template recurs if at least ``min_documents`` documents have it. The document with the
    smallest id keeps its lines, so nothing vanishes from the corpus. ``text`` and, where there
    is one, ``n_chars`` are updated. Every row stays: one that is left without a line has an empty
    text, a null text stays null, an empty table stays empty. Rows that share an id count as one
    document; rows without one count each, equal texts once, and come after all others.
    """
    digest = text_digest(docs["text"])
    key = document_key(docs["doc_id"], digest)
    keyed = materialize(docs.select(key.alias("id"), digest.alias("digest"), line_templates(docs["text"]).alias("lines")))
    own = keyed.select("id", F.explode(F.array_distinct(F.flatten("lines"))).alias("key"))
    recurring = own.groupBy("key").agg(F.count("id").alias("documents"), F.min("id").alias("first"))
    recurring = recurring.where(F.col("documents") >= min_documents).select("key", "first")
    placed = keyed.select("id", "digest", F.posexplode("lines").alias("line", "keys"))
    placed = placed.select("id", "digest", "line", F.explode("keys").alias("key"))
    dropped = (
        placed.join(recurring, "key")
        .where(F.col("id") > F.col("first"))
        .groupBy("id", "digest")
        .agg(F.collect_set("line").alias("dropped"))
        .withColumnRenamed("id", "key")
    )
    joined = with_key(docs).join(dropped, ["key", "digest"], "left").select("row", "dropped")
    lines = lines_of(F.col("row")["text"])
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row")["text"]).otherwise(text)
    return with_text(joined.select("row", text.alias("text")), docs)
