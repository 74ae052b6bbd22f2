"""Removes lines that repeat, exactly or nearly, an earlier line of the corpus.

A line is the set of its word shingles, and two lines match if these sets have a Jaccard
similarity of at least `similarity`. The join is exact: the shingles of a line are ordered
by rarity, and similar lines must share one of the first few. Pairs that do are filtered
by length, by where in this order they meet and by 64-bit summaries of their shingles, and
verified on all shingles. Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickworks.runtime import Intermediates, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shingles are counted in this many classes by their hash; the order by rarity needs no more.
_CLASSES = 4096
#: Size of a membership filter in bits; it is broadcast as rows of 64 bits, whatever the corpus.
_FILTER_BITS = 1 << 23
_PLACE = ("doc_id", "version", "n")


def _place() -> Column:
    return F.struct(*_PLACE)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with words, which are joined by single spaces.

    `version` tells rows apart that share an id but not a text.
    """
    spaced = F.regexp_replace("text", r"[\t\x0B\f\r]+[ \t\x0B\f\r]*| [ \t\x0B\f\r]+", " ")
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split(spaced, "\n")).alias("n", "line"))
    return lines.withColumn("line", F.trim("line")).where("line <> ''").withColumn("key", F.xxhash64("line"))


def _words() -> Column:
    return F.split("line", " ")


def _shingles() -> Column:
    """Hashes of a line's word shingles; none if the line is shorter, as it then matches only its exact copies."""

    def of_words(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))
        return F.transform(
            starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)])
        )

    return _let(_words(), of_words)


def _rarity(lines: DataFrame) -> Column:
    """For each class of shingles, its place when classes are ordered by how often they occur.

    The place stands in the upper bits of a token, so that tokens sort by it. Shingles are
    counted as rows of words, which Spark hashes in compiled code.
    """
    words = lines.select(_words().alias("words"))
    starts = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))
    names = [f"word{k}" for k in range(SHINGLE_WORDS)]
    shifted = words.select(*[F.slice("words", k + 1, starts).alias(name) for k, name in enumerate(names)])
    shingle = shifted.select(F.inline(F.arrays_zip(*names))).select(F.xxhash64(*names).alias("shingle"))
    counts = shingle.groupBy(F.col("shingle").bitwiseAND(F.lit(_CLASSES - 1)).alias("class")).count()
    found = {row["class"]: row["count"] for row in counts.collect()}
    order = sorted(range(_CLASSES), key=lambda c: (found.get(c, 0), c))
    places = [0] * _CLASSES
    for place, of_class in enumerate(order):
        places[of_class] = place << 50
    return F.split(F.lit(",".join(map(str, places))), ",").cast("array<bigint>")


def _ordered_tokens(rarity: Column) -> Column:
    """The different shingles of a line as numbers that sort from rare to frequent, the same in every line."""
    token = lambda s: F.get(rarity, s.bitwiseAND(F.lit(_CLASSES - 1))).bitwiseOR(F.shiftrightunsigned(s, 14))
    return F.sort_array(F.array_distinct(F.transform(_shingles(), token)))


def _prefix_length(size: Column, similarity: float) -> Column:
    return (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")


def _maybe_in(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Drops most rows whose `column` is not in the first column of `members`, and none that is."""
    slot = lambda c: F.shiftrightunsigned(F.xxhash64(c), 8).bitwiseAND(F.lit(_FILTER_BITS - 1))
    bit = lambda c: F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({c}), 8) & 63 as int))")
    member = members.columns[0]
    words = (
        members.groupBy(F.shiftright(slot(member), 6).alias("_word")).agg(F.bit_or(bit(member)).alias("_bits"))
    )
    found = rows.join(F.broadcast(words), F.shiftright(slot(column), 6) == F.col("_word"))
    return found.where(F.col("_bits").bitwiseAND(bit(column)) != 0).drop("_word", "_bits")


def _parities() -> Column:
    """For each of 64 classes of tokens, a bit that tells whether the line has an odd number of them.

    Sets that differ in d tokens have summaries that differ in at most d bits.
    """
    return F.expr("aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, cast(token & 63 as int)))")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (key, other) whose shingle sets are similar enough."""
    sets = _maybe_in(sets, "key", pairs.select(F.explode(F.array("key", "other")).alias("member")))
    one = sets.select("key", F.col("tokens").alias("_a"))
    two = sets.select(F.col("key").alias("other"), F.col("tokens").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(one, "key").join(two, "other")
        .where(both >= similarity * (F.size("_a") + F.size("_b") - both) - 1e-9)
        .select("key", "other")
    )


def _near_copies(lines: DataFrame, similarity: float, tables: Intermediates) -> DataFrame:
    """The first places of lines that are similar, but not equal, to a line with an earlier place."""
    spark = lines.sparkSession
    tokens = _ordered_tokens(_rarity(lines))
    size = F.size("tokens")
    # Sets that differ in one of fewer shingles than this are not similar enough. Different lines
    # have the same few shingles only if they repeat a cycle of words.
    least = similarity / (1 - similarity) - 1e-9
    cyclic = F.size(F.array_distinct(_words())) <= size
    prefix = F.when((size >= least) | cyclic, F.slice("tokens", 1, _prefix_length(size, similarity)))
    entries = (
        lines.select("key", "line", tokens.alias("tokens"))
        .select("key", size.alias("size"), F.posexplode(prefix).alias("place", "token"))
        .select("key", "size", (F.col("place") + 1).alias("at"), "token")
    )
    with Intermediates(spark) as passing:
        entries = passing.table(entries)
        shared = passing.table(
            entries.groupBy("token").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("token")
        )
        met = tables.table(_maybe_in(entries, "token", shared).join(shared, "token").distinct())
    keys = met.select("key").distinct()
    sets = tables.table(
        _maybe_in(lines, "key", keys).join(keys, "key")
        .select("key", _place().alias("first"), tokens.alias("tokens"))
        .groupBy("key").agg(F.min("first").alias("first"), F.first("tokens").alias("tokens"))
        .withColumn("parities", _parities())
    )
    placed = tables.table(met.join(sets.select("key", "first", "parities"), "key"))
    other = placed.select("token", *[F.col(c).alias(f"other_{c}") for c in ("key", "first", "size", "at", "parities")])
    shorter, longer = F.least("size", "other_size"), F.greatest("size", "other_size")
    needed = F.ceil((F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-9)
    left = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at")) + F.least("at", "other_at")
    unlike = F.bit_count(F.col("parities").bitwiseXOR(F.col("other_parities")))
    most_unlike = (F.col("size") + F.col("other_size")) * ((1 - similarity) / (1 + similarity)) + 1e-9
    fits = (
        (shorter >= similarity * longer - 1e-9)
        & (left >= needed)
        & (unlike <= most_unlike)
        & (F.col("other_first") < F.col("first"))
    )

    def matches(rows: DataFrame, others: DataFrame) -> DataFrame:
        pairs = rows.join(others, "token").where(fits).select("key", F.col("other_key").alias("other")).distinct()
        with Intermediates(spark) as passing:
            return tables.table(_verified(passing.table(pairs), sets, similarity).select("key").distinct())

    # Most near copies match the earliest line that shares a shingle with them, so this one
    # is tried first; only lines that match none of these are compared with all others.
    earliest = other.groupBy("token").agg(F.min(F.struct("other_first", "other_key", "other_size", "other_at", "other_parities")).alias("e"))
    matched = matches(placed, earliest.select("token", "e.*"))
    rest = matches(placed.join(matched, "key", "left_anti"), other)
    return sets.join(matched.union(rest), "key").select("first.*")


def _exact_copies(lines: DataFrame, tables: Intermediates) -> DataFrame:
    """The places of lines that have the same words as a line with an earlier place."""
    key = ["key", "check"]
    places = lines.select("key", F.hash("line").alias("check"), *_PLACE)
    repeated = tables.table(
        places.groupBy(*key).agg(F.min(_place()).alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    )
    copies = _maybe_in(places, "key", repeated).join(repeated, key)
    return copies.where(_place() != F.col("first")).select(*_PLACE)


def dedup_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """`docs` without the lines that match an earlier line; all rows and columns stay.

    Lines are ordered by doc_id, then by their place in the text. Words are split at runs of
    ASCII white space. A line of fewer than five words is a single shingle, so it matches only
    lines of the same words; a line without words is left alone. A document that loses all its
    lines keeps an empty text; a null text stays null. Null ids come first, and rows that
    repeat both id and text count as one document, so that both keep the same lines.
    """
    lines = _lines(docs.where("text is not null"))
    with Intermediates(docs.sparkSession) as tables:
        exact = tables.table(_exact_copies(lines, tables))
        removed = materialize(exact.union(_near_copies(lines, similarity, tables)))
    numbers = F.array_sort(F.collect_set("n"))
    marks = removed.groupBy("doc_id", "version").agg(numbers.alias("numbers")).select(
        F.col("doc_id").alias("_id"),
        F.col("version").alias("_version"),
        # One character per line up to the last one removed.
        F.array_join(
            F.transform(
                "numbers",
                lambda n, i: F.concat(
                    F.repeat(F.lit("0"), n - F.coalesce(F.get("numbers", i - 1), F.lit(-1)) - 1), F.lit("1")
                ),
            ),
            "",
        ).cast("binary").alias("_marks"),
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("_own"), F.struct("*").alias("_row"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_version"))
    joined = rows.join(marks, same, "left")
    kept = F.expr(
        "array_join(filter(split(_row.text, '\\n'), (line, i) -> coalesce(substring(_marks, i + 1, 1) <> X'31', true)), '\\n')"
    )
    text = F.when(F.col("_marks").isNull(), F.col("_row.text")).otherwise(kept)
    return joined.select(*[(text if c == "text" else F.col("_row").getField(c)).alias(c) for c in docs.columns])
