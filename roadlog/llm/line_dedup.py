"""Removing lines that repeat, exactly or nearly, across documents.

An exact set-similarity join on the distinct words of each line.  The words of a
line are put in one order for all lines, the longest first since long words tend to
be rare.  Few differences can't part all neighbours in that order, so two lines whose
Jaccard similarity reaches the threshold share a pair of neighbours near its start,
and only lines that do are compared.  Lengths and a bitmap of each line's words rule
out most others without reading the lines; the rest are verified on all their words.

Lines of equal words are reduced to their first occurrence before the join, and the
join asks only whether an earlier match exists, so large groups of copies never turn
into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlog.llm.staging import join_few, stage, table

#: Similarity in percent.
PERCENT = 80

#: White space of any kind, other than blanks and line ends.
SPACES = r"[\p{IsWhite_Space}\x1c-\x1f&&[^ \n]]"
#: Lines of so many words also have a bitmap of 128 bits.
HALF_FROM = 96


def _neighbours(percent: int) -> str:
    """How many pairs of neighbours a line of ``n`` words is found by; none if only equal words are similar.

    A word that only one line has parts two pairs of its own line, and one of the other.  At
    50 percent or less that may be all of them, and single words take the place of pairs.
    """
    most = f"(2 * n * {100 - percent}) div 100 + 1" if percent > 50 else f"n - (n * {percent} + 99) div 100 + 1"
    return f"if(100 * n >= {percent} * (n + 1), cast({most} as int), 0)"


def text_lines(docs: DataFrame, *keep: str) -> DataFrame:
    """The lines of ``docs`` (id, text) in lower case, without blank ones; only blanks part their words."""
    text = F.regexp_replace(F.lower("text"), SPACES, " ")
    return docs.select("id", *keep, F.posexplode(F.split(text, "\n")).alias("line", "text")).where("trim(text) != ''")


def line_words(lines: DataFrame) -> DataFrame:
    """``lines`` (id, line, text) with their distinct ``words`` and how many those are (``n``)."""
    words = F.array_distinct(F.array_remove(F.split("text", " "), ""))
    return lines.select("id", "line", words.alias("words")).select("*", F.size("words").alias("n"))


def described_lines(lines: DataFrame, percent: int) -> DataFrame:
    """``lines`` (id, line, words, n) with a ``digest`` of the words, bitmaps and the first words in order (``prefix``).

    A word's number has 5 bits for its length and 27 of a hash, so that the longest words come first.
    The bitmaps change by at most one bit for each word by which two lines differ.  ``bits`` has 64
    bits.  ``half`` has those of every other word, so that it and what it leaves of ``bits`` make 128.
    """
    number = "transform(words, word -> shiftleft(15 - least(octet_length(word), 31), 27) | shiftrightunsigned(hash(word), 5))"
    numbers = lines.select("id", "line", "n", F.xxhash64(F.sort_array("words")).alias("digest"),
                           F.sort_array(F.expr(number)).alias("numbers"))
    bits = "aggregate(numbers, 0L, (bits, word) -> bits ^ shiftleft(1L, word))"
    half = "aggregate(numbers, 0L, (bits, word) -> bits ^ shiftleft(cast(shiftright(word, 6) & 1 as long), word))"
    return numbers.select("id", "line", "n", "digest", F.expr(bits).alias("bits"), F.expr(f"if(n < {HALF_FROM}, null, {half})").alias("half"),
                          F.expr(f"slice(numbers, 1, {_neighbours(percent)} + 1)").alias("prefix"))


def _earlier(a: str, b: str) -> Column:
    """Whether the line of ``b`` comes before that of ``a``."""
    return F.expr(f"{b}.id < {a}.id or ({b}.id = {a}.id and {b}.line < {a}.line)")


def _differ(bits: str, half: str) -> str:
    """Least number of words by which two lines differ, from their bitmaps' sums without carry."""
    return f"coalesce(bit_count({half}) + bit_count({bits} ^ {half}), bit_count({bits}))"


def _may_match(a: str, b: str, percent: int) -> Column:
    """Join condition of a line ``a`` and an earlier one, ``b``, that share a pair of neighbours.

    Similar lines differ by at most a fixed part of the words of both, which their bitmaps
    and lengths must allow.
    """
    found = F.expr(f"{a}.key = {b}.key")
    for differ in (f"abs({a}.n - {b}.n)", _differ(f"({a}.bits ^ {b}.bits)", f"({a}.half ^ {b}.half)")):
        found &= F.expr(f"{differ} * {100 + percent} <= ({a}.n + {b}.n) * {100 - percent}")
    return found & _earlier(a, b)


def _verified(a: str, b: str, percent: int) -> Column:
    """Whether two lines share enough words to be similar."""
    least = F.expr(f"({percent} * ({a}.n + {b}.n) + {99 + percent}) div {100 + percent}")
    return F.size(F.array_intersect(f"{a}.words", f"{b}.words")) >= least


def _keys(lines: DataFrame, percent: int) -> DataFrame:
    """A row (key, id, line) for each pair of neighbours that a line is found by."""
    following = "coalesce(get(prefix, pos + 1), 0)" if percent > 50 else "0"
    key = f"coalesce(shiftleft(cast(word as long), 32) | (cast({following} as long) & 4294967295), 0)"
    return (lines.select("id", "line", "n", "prefix", F.posexplode("prefix").alias("pos", "word"))
            .where(f"pos < {_neighbours(percent)}").select(F.expr(key).alias("key"), "id", "line"))


def _of_shared_keys(lines: DataFrame, percent: int) -> DataFrame:
    """A row for each pair of neighbours that a line is found by, if another line has the same."""
    same = F.count("*").over(Window.partitionBy("key"))
    found = _keys(lines, percent).withColumn("same", same).where("same > 1").drop("same")
    return found.join(lines.select("id", "line", "n", "bits", "half"), ["id", "line"])


def _match_first_of_key(rows: DataFrame, words: DataFrame, percent: int) -> DataFrame:
    """Lines that are similar to the first line with one of their keys."""
    heads = rows.groupBy("key").agg(F.min(F.struct("id", "line", "n", "bits", "half")).alias("b")).select("key", "b.*")
    pairs = (rows.alias("a").join(heads.alias("b"), _may_match("a", "b", percent))
             .select("a.id", "a.line", F.col("b.id").alias("id2"), F.col("b.line").alias("line2")).distinct())
    return (pairs.join(words.select(F.col("id").alias("id2"), F.col("line").alias("line2"), F.struct("n", "words").alias("b")),
                       ["id2", "line2"])
            .join(words.select("id", "line", F.struct("n", "words").alias("a")), ["id", "line"])
            .where(_verified("a", "b", percent)).select("id", "line").distinct())


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Lines (id, line) of ``docs`` (id, text) with an equal or similar one before them.

    Lines are ordered by document id, then position, both from the smallest.
    """
    lines = stage(described_lines(line_words(text_lines(docs)), percent), "lines")
    first = F.min(F.struct("id", "line", "half", "prefix")).alias("first")
    firsts = stage(lines.groupBy("digest", "bits", "n").agg(first).select("first.*", "n", "bits"), "first_lines")
    copies = lines.select("id", "line").join(firsts, ["id", "line"], "left_anti")

    rows = stage(_of_shared_keys(firsts, percent), "shared_keys")
    may_match = _may_match("a", "b", percent)
    later = rows.alias("a").join(rows.alias("b"), may_match, "left_semi")
    earlier = rows.alias("b").join(rows.alias("a"), may_match, "left_semi")
    likely = stage(later.select("id", "line", F.lit(True).alias("later"))
                   .union(earlier.select("id", "line", F.lit(False)))
                   .groupBy("id", "line").agg(F.max("later").alias("later")), "likely_lines")

    count = likely.count()
    wanted = likely.groupBy("id").agg(F.collect_list("line").alias("wanted"))
    texts = text_lines(join_few(docs, wanted, "id", "inner", count), "wanted").where("array_contains(wanted, line)")
    words = stage(line_words(texts), "likely_line_words")
    rows = stage(join_few(rows, likely, ["id", "line"], "inner", count), "likely_keys")
    near = stage(_match_first_of_key(rows, words, percent), "near_first_lines")

    # What is left has no match among those first lines, but may have one elsewhere.
    rest = join_few(rows.where("later"), near, ["id", "line"], "left_anti", count)
    later = stage(rest.alias("a").join(rows.alias("b"), may_match, "left_semi"), "open_keys")
    earlier = rows.alias("b").join(later.alias("a"), may_match, "left_semi")
    # Only keys through which a line may match another carry all words of their line.
    later, earlier = (keys.join(words, ["id", "line", "n"]) for keys in (later, earlier))
    others = later.alias("a").join(earlier.alias("b"), may_match & _verified("a", "b", percent), "left_semi")
    return copies.union(near).union(others.select("id", "line")).distinct()


def drop_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of any document.

    Lines repeat when the Jaccard similarity of their distinct words is at least
    ``percent``; words stand between white space, and case doesn't count.  A line in a
    script without spaces is one word, so only its copies repeat it.  Blank lines
    stay.  Every document stays too, with an empty text if all its lines go.  A null text stays null.  Rows that repeat a
    ``doc_id`` are one document; a null id comes before all others.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    gone = stage(repeated_lines(docs.select(key.alias("id"), "text").where("text is not null"), percent),
                 "repeated_lines")
    count = gone.count()
    gone = gone.groupBy("id").agg(F.collect_list("line").alias("__gone")).withColumnRenamed("id", "__id")
    all_lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone"))
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("__lines"), i)), "\n")
    return (join_few(docs.withColumn("__id", key), gone, "__id", "left", count).withColumn("__lines", F.when(F.col("__gone").isNotNull(), all_lines))
            .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(text))
            .select(*docs.columns))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without their repeated lines, and how many lines each had and lost."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = F.when(F.coalesce("text", F.lit("")) == "", 0).otherwise(breaks + 1)
    done = drop_repeated_lines(docs.withColumn("lines_before", lines))
    return done.select("doc_id", "text", "lines_before", lines.alias("lines_after"))
