"""Secrets in texts: credential patterns and strings that look random, as column expressions.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Beyond them,
a window slides over every candidate string of one character class and sums the Shannon
entropy of its characters from counts that change by one character in and one out. A string
whose window exceeds its class's threshold is a secret, unless the allow-list has it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlift.llm.corpus import with_text

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CHUNK = 256
#: Values whose running sum is taken at once, and characters whose counts share a number.
BLOCK = 64
PACKED = 12


@dataclass(frozen=True)
class CharacterClass:
    """Candidates match ``pattern``; a window of them is suspect from ``bits`` per character."""

    pattern: str
    bits: float


# A candidate starts where its run of characters does and has both a letter and a digit.
CLASSES = (
    CharacterClass(r"(?<![A-Za-z0-9+/_=-])(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{20,}(?![A-Za-z0-9+/_=-])", 3.0),
    CharacterClass(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}", 3.7),
)
# Identifiers that are random but public, placeholders, and paths of words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|(?i)example|placeholder|x{6}"
    r"|^/?([a-zA-Z_-]+/|[a-zA-Z_-]+[0-9]{1,4}/)+[a-zA-Z_-]*[0-9]{0,4}$"
)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every whole number what ``combine`` makes of 0 and those before it.

    Arrays can only be extended by copying them, so values run within blocks of 64, then over the blocks.
    """

    def run(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.array(start), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))

    last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
    before = F.slice(run(totals, F.lit(0)), F.lit(1), last + 1)
    return F.flatten(F.zip_with(blocks, before, lambda block, start: F.slice(run(block, start), F.lit(1), F.size(block))))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """``start, end, kind, found`` of the leftmost matches that don't overlap, in code points.

    The gaps between the matches and the matches themselves, laid end to end, are the text.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    order = F.lit(KINDS.index(kind))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
    # An array of one binds the pairs, so that the text is searched once.
    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("size"), m.alias("found"))
    )

    def place(pairs: Column) -> Column:
        before = running(F.transform(pairs, lambda p: p["gap"] + p["size"]), lambda a, b: a + b)
        return F.zip_with(
            pairs, before, lambda p, at: F.struct(
                (at + p["gap"]).alias("start"), order.alias("kind"), (at + p["gap"] + p["size"]).alias("end"), p["found"].alias("found")
            )
        )

    return F.when(text.rlike(pattern), F.get(F.transform(F.array(pairs), place), F.lit(0))).otherwise(empty)


def plogp(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(string: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of an ASCII string.

    With counts c of the characters in a window of w, it is log2(w) minus the sum of c log2(c)
    over w. A step raises the count of the character that enters and lowers that of the one that
    leaves, so only their terms of the sum are exchanged. The counts are kept in five bits each,
    twelve to a number. Long strings are read in chunks that overlap by a window less one.
    """
    stride = CHUNK - WINDOW + 1
    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.char_length(string) - WINDOW, F.lit(0))) / stride).cast("int")),
        lambda k: F.substr(string, k * stride + 1, F.lit(CHUNK)),
    )

    def count_of(counts: Column, code: Column) -> Column:
        packed = F.get(counts, F.floor(code / PACKED).cast("int"))
        return F.call_function("shiftright", packed, code % PACKED * 5).bitwiseAND(F.lit(31))

    def changed(counts: Column, code: Column, by: Column) -> Column:
        unit = F.call_function("shiftleft", F.lit(1).cast("long"), code % PACKED * 5) * by
        return F.transform(counts, lambda packed, i: packed + F.when(i == F.floor(code / PACKED), unit).otherwise(0))

    def of_chunk(chunk: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            full = i > WINDOW
            enters, leaves = F.ascii(F.substr(chunk, i, F.lit(1))), F.ascii(F.substr(chunk, F.greatest(i - WINDOW, F.lit(1)), F.lit(1)))
            out = count_of(state["counts"], leaves)
            left = F.when(full, changed(state["counts"], leaves, F.lit(-1))).otherwise(state["counts"])
            into = count_of(state["counts"], enters) - (full & (enters == leaves)).cast("int")
            total = state["total"] - F.when(full, plogp(out) - plogp(out - 1)).otherwise(F.lit(0.0)) + plogp(into + 1) - plogp(into)
            return F.struct(
                changed(left, enters, F.lit(1)).alias("counts"),
                total.alias("total"),
                F.when(i >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
            )

        none = F.array_repeat(F.lit(0).cast("long"), 128 // PACKED + 1)
        start = F.struct(none.alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
        steps = F.sequence(F.lit(1), F.char_length(chunk))
        return F.aggregate(steps, start, slide, lambda s: F.log2(F.lit(float(WINDOW))) - s["least"] / WINDOW)

    return F.array_max(F.transform(chunks, of_chunk))


def random_strings(text: Column, character_class: CharacterClass) -> Column:
    spans = matches(text, character_class.pattern, "entropy")
    unlisted = F.filter(spans, lambda s: ~s["found"].rlike(ALLOWED))
    return F.filter(unlisted, lambda s: highest_entropy(s["found"]) >= character_class.bits)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as ``start, kind, end`` by start, then kind (a position in ``KINDS``).

    Positions are code points, ends exclusive. Spans of different kinds may overlap. An assigned
    secret has at least 8 characters, an access key 16, a hexadecimal string 32. A null or empty
    text has none.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        matches(text, ASSIGN, "assign"), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 8
    )
    found = F.concat(
        assigned,
        F.filter(matches(text, ACCESS, "access"), lambda s: s["end"] - s["start"] >= 16),
        # Shorter runs fail anyway, and each is a run of its own, so none of them need be taken up.
        matches(text, HEX.replace("+", "{32,}"), "hex"),
        F.array_distinct(F.concat(*[random_strings(text, c) for c in CLASSES])),
    )
    return F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every secret; overlapping spans share one mark."""

    # What lies between a span and the furthest end of those before it stays; none does if they overlap.
    before = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    kept = F.zip_with(
        spans, before, lambda s, end: F.when(s["start"] >= end, F.concat(F.substr(text, end + 1, s["start"] - end), F.lit(mark))).otherwise("")
    )
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    rest = F.substr(text, last + 1, F.char_length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(kept, ""), rest)).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns and every row, secrets in ``text`` replaced by a mark.

    ``n_chars``, where there is one, is updated. Null texts stay null.
    """
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), secret_spans(docs["text"]).alias("spans"))
    return with_text(found.select("row", redacted(F.col("row")["text"], F.col("spans")).alias("text")), docs)
