"""Finding credentials in texts, and removing them.

Three patterns find assignments, cloud access keys and long hex strings.
Secrets of no known form are found by their randomness: a window slides over
each long string of key-like characters.  Its Shannon entropy is kept up to
date from the counts of its characters, and so is how often capitals, small
letters and digits follow each other, which tells keys from names and paths.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log2
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: What the patterns find, by kind. An assignment's value is its second group.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6

#: Strings that are judged by their randomness, unless an assignment holds them.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: From one kind of character to another, apart from a capital before small letters, as names have them.
CHANGE = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
#: What a random window has at least, by character class: bits per character and changes. Of 100 random
#: windows of 20 characters at most 3 have less, of mixed ones 7. 20 characters have 4.32 bits at most.
CLASSES = (("[0-9a-fA-F]{20,}", 2.9, 2), ("[a-z0-9]{20,}", 3.4, 3), ("[A-Z0-9]{20,}", 3.4, 3))
#: The same for whole candidates with capitals, small letters and digits, which may hold separators.
MIXED, ALL_KINDS = (3.64, 5), r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])"
#: Candidates that are never secrets: words without a digit, ids of the common
#: 8-4-4-4-12 form, and numbers, dates or versions.
ALLOWED = (r"^[^0-9]*$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9_=/+-]*$")

SPAN = "array<struct<start:int,rank:int,end:int>>"
KINDS = ("assign", "access", "hex", "random")
#: Counts up to WINDOW take five bits, twelve of them a 64-bit word.
BITS, IN_A_WORD = 5, 12
#: Values whose running sum, or characters whose piece of text, are worked out together.
TOGETHER = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(text: Column) -> Column:
    """The text in pieces of ``TOGETHER`` characters; the last may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TOGETHER}}}"), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each of the whole numbers joined with all before it, by sum or maximum.

    Parts of the array are worked through on their own, then what lies before
    each is added, so the time grows with the number of values.
    """
    def scan(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda out, v: F.array_append(out, join(F.element_at(out, -1), v)))

    def joined(parts: Column) -> Column:
        before = scan(F.transform(parts, lambda part: F.element_at(part, -1)))
        return _with(before, lambda sums: F.flatten(F.transform(parts, lambda part, i: F.transform(
            F.slice(part, 2, TOGETHER), lambda v: join(F.get(sums, i), v)))))

    def cut(whole: Column) -> Column:
        parts = F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / TOGETHER).cast("int"))
        return F.when(F.size(whole) == 0, whole).otherwise(
            _with(F.transform(parts, lambda i: scan(F.slice(whole, i * TOGETHER + 1, TOGETHER))), joined))

    return _with(values, cut)


def _matches(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match as ``start, end, found``, in code points."""
    def placed(found: Column) -> Column:
        # There is one gap more than there are matches: the text behind the last.
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = _running(F.zip_with(found, gaps, lambda f, gap: F.length(gap) + F.length(f)), add)
        return F.zip_with(found, ends, lambda f, end: F.struct((end - F.length(f)).alias("start"), end.alias("end"), f.alias("found")))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def _has_random_window(string: Column, bits: float, changes: int) -> Column:
    """Whether a window of the string has at least so many bits per character and changes of kind.

    With n counts of a character, a window's entropy is
    ``log2(WINDOW) - sum(n log2 n) / WINDOW``.  Counts, sum and changes are
    carried on from window to window by the character that enters and the
    one that leaves.
    """
    first, last = ord("+"), ord("z")
    weights = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(WINDOW + 1)])

    def changed(before: Column, after: Column) -> Column:
        def digit(c: Column) -> Column:
            return c.between(ord("0"), ord("9"))

        def capital(c: Column) -> Column:
            return c.between(ord("A"), ord("Z"))

        def small(c: Column) -> Column:
            return c.between(ord("a"), ord("z"))

        found = (small(before) & (capital(after) | digit(after))) | (capital(before) & digit(after)) | (
            digit(before) & (capital(after) | small(after)))
        return F.when(found, 1).otherwise(0)

    def one_in(code: Column, word: Column) -> Column:
        """The number that adds one to a character's count in a word of packed counts."""
        own = F.floor((code - first) / IN_A_WORD) == word
        return F.when(own, F.get(F.array(*[F.lit(1 << BITS * k).cast("bigint") for k in range(IN_A_WORD)]),
                                 (code - first) % IN_A_WORD)).otherwise(F.lit(0).cast("bigint"))

    def count_of(counts: Column, code: Column) -> Column:
        word = F.get(counts, F.floor((code - first) / IN_A_WORD).cast("int"))
        return F.call_function("shiftright", word, (code - first) % IN_A_WORD * BITS).bitwiseAND(2 ** BITS - 1).cast("int")

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            entering, leaving = F.get(codes, i), F.get(codes, i - WINDOW)
            counts = F.transform(state["counts"], lambda word, i: word + one_in(entering, i) - one_in(leaving, i))
            n_in, n_out = count_of(state["counts"], entering), count_of(state["counts"], leaving)
            moved = F.when(leaving == entering, 0.0).otherwise(
                F.get(weights, n_in + 1) - F.get(weights, n_in)
                - F.coalesce(F.get(weights, n_out) - F.get(weights, n_out - 1), F.lit(0.0)))
            changes_now = (state["changes"] + changed(F.get(codes, i - 1), entering)
                           - changed(leaving, F.get(codes, i - WINDOW + 1)))
            return F.struct(counts.alias("counts"), (state["sum"] + F.coalesce(moved, F.lit(0.0))).alias("sum"),
                            changes_now.alias("changes"),
                            (state["found"] | ((i >= WINDOW - 1) & (changes_now >= changes)
                             & (state["sum"] + moved <= (log2(WINDOW) - bits) * WINDOW + 1e-9))).alias("found"))

        start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), -(-(last - first + 1) // IN_A_WORD)).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(0).alias("changes"), F.lit(False).alias("found"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["found"])

    def judged(part: Column) -> Column:
        # Few ordinary strings have enough changes in all.
        return F.when(F.regexp_count(part, F.lit(CHANGE)) < changes, False).otherwise(
            _with(F.transform(F.split(part, ""), F.ascii), slide))

    def found(blocks: Column) -> Column:
        # Parts reach into the next one, so that each window lies whole in one; the first random one ends the search.
        return F.exists(F.transform(blocks, lambda block, i: F.concat(block, F.coalesce(
            F.substring(F.get(blocks, i + 1), 1, WINDOW - 1), F.lit("")))), judged)

    return _with(_blocks(string), found)


def _random(string: Column) -> Column:
    """Whether a candidate, or a part of one character class, is random enough for its class and not allowed."""
    def allowed(found: Column) -> Column:
        return reduce(or_, [found.rlike(pattern) for pattern in ALLOWED])

    def holds(pattern: str, bits: float, changes: int) -> Column:
        parts = F.regexp_extract_all(string, F.lit(pattern), F.lit(0))
        return F.exists(parts, lambda part: F.when(allowed(part), False).otherwise(_has_random_window(part, bits, changes)))

    whole = F.when(string.rlike(ALL_KINDS), _has_random_window(string, *MIXED)).otherwise(False)
    return F.when(allowed(string), False).otherwise(reduce(or_, [holds(*of_class) for of_class in CLASSES]) | whole)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with columns ``_base`` and ``_spans``: arrays of ``start, rank, end``.

    ``rank`` is the kind's place in ``KINDS``; offsets are code points, the
    end exclusive.  ``_base`` holds what the patterns find, ``_spans`` also
    the random strings that these don't cover whole.  Both are sorted by start,
    then kind.  A null or empty text has no spans; rows and other columns stay
    as they are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def ranked(matches: Column, rank: int) -> Column:
        return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                       m["end"].alias("end")))

    assigned = F.filter(_matches(text, ASSIGNMENT),
                        lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= SHORTEST_VALUE)
    base = F.array_sort(F.concat(ranked(assigned, 0), ranked(_matches(text, ACCESS_KEY), 1),
                                 ranked(_matches(text, HEX_STRING), 2))).cast(SPAN)

    def random(m: Column) -> Column:
        # An assignment takes its value whole; of other strings, the two patterns for keys may leave a rest.
        rest = F.regexp_replace(m["found"], f"{ACCESS_KEY}|{HEX_STRING}", "")
        return F.when(m["found"].rlike(f"^{ASSIGNMENT}") | (rest == ""), False).otherwise(_random(m["found"]))

    more = F.filter(_matches(text, f"{ASSIGNMENT}|{CANDIDATE}"), random)
    return docs.select("*", base.alias("_base"), ranked(more, 3).alias("_more")).withColumn(
        "_spans", F.array_sort(F.concat("_base", "_more")).cast(SPAN)).drop("_more")


def _without(text: Column, spans: Column, placeholder: str) -> Column:
    """The text with each span, or row of overlapping ones, replaced."""
    def replaced(blocks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / TOGETHER).cast("int")
            some = F.slice(blocks, first + 1, F.floor(end / TOGETHER).cast("int") - first + 1)
            return F.when(end > start, F.substring(F.array_join(some, ""), start - first * TOGETHER + 1, end - start)).otherwise("")

        def joined(ends: Column) -> Column:
            pieces = F.transform(spans, lambda span, i: _with(F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda at: F.when(
                span["start"] < at, F.lit("")).otherwise(F.concat(piece(at, span["start"]), F.lit(placeholder)))))
            return F.concat(F.array_join(pieces, ""), piece(F.element_at(ends, -1), F.length(text)))

        return _with(_running(F.transform(spans, lambda span: span["end"]), F.greatest), joined)

    return _with(_blocks(text), replaced)


def redact_secrets(docs: DataFrame, placeholder: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there, counted anew.

    Overlapping spans give one placeholder.  A text without secrets, null
    included, stays as it is, and so do rows and other columns, whatever
    their names are.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text")).select(
        "row", (F.size("_spans") > 0).alias("any"), F.when(F.size("_spans") > 0, _without(F.col("text"), F.col("_spans"), placeholder))
        .otherwise(F.col("text")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        counted = F.when(F.col("any"), F.length("text")).otherwise(F.col("row.n_chars"))
        changed["n_chars"] = counted.cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the count of each pattern's finds, their digest, and all spans as text."""
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("_base", lambda s: s["rank"] == rank)).cast("long")

    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed("_base"), 256).alias("base_sha256"), listed("_spans").alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of all documents."""
    return secret_report(read_table(spark, base_dir, "documents"))
