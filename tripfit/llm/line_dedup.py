"""Removing lines that repeat an earlier line of the corpus, exactly or but for a small change.

The near repeats are found by their deletion neighbourhoods. A line is taken as a sequence of words,
and again as one of sentences. All variants with one unit deleted are hashed, and two lines with an
equal variant are one edit apart: one unit replaced (same place deleted in both) or one inserted
(deleted in one only). Each line is then compared in words with the earliest line of each variant, as
a sentence may hold any amount of text. No pairs are listed, however common a line is.

One edit leaves the first or the last half of a line as it is. Only lines that share a half with another
line get variants, and only for the units outside that half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.sources.tables import load

#: With fewer words or sentences, one changed is too much of a line to call it a repeat.
LEAST_WORDS = 5
LEAST_SENTENCES = 5
#: A line with one changed sentence repeats another if no more words differ.
MOST_WORDS = 4
#: White space other than a single space character, and what a line with any of it contains.
_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SPACE_SIGNS = ("  ", "\t", "\x0b", "\x0c", "\r")


def _normal(line: Column) -> Column:
    """The line in lower case with single spaces. Most lines have no others, and a plain search is cheaper than a pattern."""
    lower, spaced = F.lower(line), reduce(Column.__or__, [F.contains(line, F.lit(sign)) for sign in _SPACE_SIGNS])
    return F.trim(F.when(spaced, F.regexp_replace(lower, _SPACE, " ")).otherwise(lower))


def _by_sentence(line: Column) -> Column:
    """A normal line, which has no line breaks, with one instead of the space behind each sentence."""
    for mark in ".!?;":
        line = F.replace(line, F.lit(f"{mark} "), F.lit(f"{mark}\n"))
    return line


def _lines(docs: DataFrame) -> DataFrame:
    """at (doc_id and place) and line, as in the text, of every line with words."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(F.struct("doc_id", "place").alias("at"), "line")


def _half_keys(line: Column, gap: str, least: int) -> Column:
    """The number of a line's units, which `gap` parts, and hashes of its first and last ones, a little under half each.

    One edit leaves one half as it is, so lines one edit apart have such a hash in common. Lengths
    may differ by one, so each line has the halves of its own length and of the next smaller one, in
    turn. Short lines have none. Halves are hashed as text, without taking the line apart.
    """
    count, keys = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(gap), F.lit(""))) + 1, []
    for fewer in (1, 2):
        half = F.floor((count - fewer) / 2).cast("int")
        new = F.lit(True) if fewer == 1 else count % 2 == 1  # else both lengths have the same halves
        for name, side in (("first", half), ("last", -half)):
            keys.append(F.when(new, F.xxhash64(F.lit(name), half, F.call_function("substring_index", line, F.lit(gap), side))))
    return F.struct(count.alias("count"), F.when(count >= least, F.array(*keys)).alias("halves"))


def _halved_lines(docs: DataFrame, least_words: int, least_sentences: int) -> DataFrame:
    """at, line_id (a hash of the normal line) and, as words and as sentences, the half keys of every line with words.

    This reads every line of the corpus. Its generated code must stay below 8000 bytes a method, as the
    JVM doesn't compile longer ones.
    """
    lines = _lines(docs).select("at", _normal(F.col("line")).alias("line"))
    lines = lines.select("at", "line", _by_sentence(F.col("line")).alias("by_sentence"))
    words, sentences = _half_keys(F.col("line"), " ", least_words), _half_keys(F.col("by_sentence"), "\n", least_sentences)
    return lines.select("at", F.xxhash64("line").alias("line_id"), words.alias("words"), sentences.alias("sentences"))


def _with_equal_halves(firsts: DataFrame, kind: str) -> DataFrame:
    """Lines that share a half with a different line: which halves, and whether one of another length has it.

    `firsts` holds different lines as line_id, the number of units and the half keys of `kind`.
    """
    halves = firsts.select("line_id", F.col(f"{kind}.count").alias("count"), F.posexplode(f"{kind}.halves").alias("place", "half"))
    halves = halves.where("half IS NOT NULL")
    shared = halves.groupBy("half").agg(
        F.min("line_id").alias("a"), F.max("line_id").alias("b"), (F.min("count") < F.max("count")).alias("uneven")
    ).where("a < b").select("half", "uneven")
    side = F.col("place") % 2
    return halves.join(shared, "half").groupBy("line_id").agg(
        F.max(side == 0).alias("same_first"), F.max(side == 1).alias("same_last"), F.max("uneven").alias("uneven")
    )


def _placed(units: str) -> Column:
    """One hash of a list of units, each taken with its place."""
    hashes = F.transform(units, lambda x, i: F.xxhash64(x, i))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))


def _replacements(lines: DataFrame) -> DataFrame:
    """line_id, at and, for each unit that may be replaced, the hash of its place and of all other units."""
    hashed = lines.select("line_id", "at", "same_first", "same_last", F.transform("units", lambda x, i: F.xxhash64(x, i)).alias("hashes"),
                          _placed("units").alias("total"))
    count = F.size("hashes")
    half = F.floor((count - 2) / 2)

    def variant(x: Column, i: Column) -> Column:
        open_ = (F.col("same_first") & (i >= half)) | (F.col("same_last") & (i < count - half))
        return F.when(open_, F.xxhash64(count, i, F.col("total").bitwiseXOR(x)))

    each = F.explode(F.array_compact(F.transform("hashes", variant)))
    return hashed.select("line_id", "at", each.alias("variant"), F.lit(True).alias("whole"))


def _deletions(lines: DataFrame) -> DataFrame:
    """For each unit of each line, the hash (as by _placed) of the line without it.

    Units after the deleted one move down by one place. A running XOR gives all hashes of a line in
    one pass over it, however long it is.
    """
    hashes = F.transform("units", lambda x, i: F.struct(F.xxhash64(x, i).alias("stays"), F.xxhash64(x, i - 1).alias("moves")))
    rows = lines.select("line_id", "at", F.posexplode(hashes).alias("deleted", "unit")).select("line_id", "at", "deleted", "unit.*")
    stays, moves = F.col("stays"), F.col("moves")
    line = Window.partitionBy("line_id")
    before = line.orderBy("deleted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running, moved = F.bit_xor(stays.bitwiseXOR(moves)).over(before), F.bit_xor(moves).over(line)
    return rows.select("line_id", "at", running.bitwiseXOR(stays).bitwiseXOR(moved).alias("variant"), F.lit(False).alias("whole"))


def _one_edit_apart(lines: DataFrame) -> DataFrame:
    """line_id and earlier_id: for each variant of each line, the earliest line that it matches.

    `lines` holds different lines as line_id, at, units and the columns of _with_equal_halves.
    """
    uneven = lines.where("uneven")
    whole = uneven.select("line_id", "at", _placed("units").alias("variant"), F.lit(True).alias("whole"))
    variants = _replacements(lines).union(_deletions(uneven)).union(whole)
    # A line with a unit deleted matches only whole lines; replaced units match each other.
    line = F.struct("at", "line_id")
    earliest = variants.groupBy("variant").agg(
        F.min(line).alias("any"), F.min(F.when(F.col("whole"), line)).alias("of_whole"), F.count("*").alias("lines")
    ).where("lines > 1")
    earlier = F.when(F.col("whole"), F.col("any")).otherwise(F.col("of_whole"))
    matches = variants.join(earliest, "variant").withColumn("earlier", earlier).where("earlier.at < at")
    return matches.select("line_id", F.col("earlier.line_id").alias("earlier_id")).distinct()


def _word_signs(words: str) -> Column:
    """The words as a string with one character for each, out of 2**20, so that edits of it are edits of words."""
    signs = F.transform(words, lambda x: F.lpad(F.hex(F.pmod(F.xxhash64(x), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(signs, "")), "UTF-32")


def repeated_lines(
    spark: SparkSession, docs: DataFrame, least_sentences: int = LEAST_SENTENCES, least_words: int = LEAST_WORDS
) -> DataFrame:
    """doc_id and removed, the places (from 0) of the lines to remove, for documents with such lines.

    A line goes if an earlier one, by doc_id and place, is equal but for case and white space, or is
    one word away from it, both having `least_words` or more. With `least_sentences` or more in both,
    it also goes if the earliest line that is one sentence away differs by at most MOST_WORDS words.
    Lines without words stay.
    """
    kinds = ("words", "sentences")
    lines = settled(spark, _halved_lines(docs.select("doc_id", "text"), least_words, least_sentences))
    firsts = lines.groupBy("line_id").agg(F.min(F.struct("at", *kinds)).alias("first"))
    firsts = settled(spark, firsts.select("line_id", "first.*"))

    shared = [_with_equal_halves(firsts, kind).select("line_id", F.struct("same_first", "same_last", "uneven").alias(kind)) for kind in kinds]
    wanted = shared[0].join(shared[1].withColumnRenamed("sentences", "by_sentence"), "line_id", "full").withColumnRenamed("words", "by_word")
    wanted = settled(spark, firsts.select("line_id", "at").join(wanted, "line_id"))
    long = _lines(docs.select("doc_id", "text")).join(wanted, "at")
    # As a difference, this is no join key, which would be worked out for every line of the corpus.
    same = F.xxhash64("line").bitwiseXOR(F.col("line_id")) == 0
    long = long.withColumn("line", _normal(F.col("line"))).where(same).dropDuplicates(["line_id"])
    units = F.split("line", " ").alias("words"), F.split(_by_sentence(F.col("line")), "\n").alias("sentences")
    long = settled(spark, long.select("line_id", "at", "by_word", "by_sentence", *units))
    pairs = [
        _one_edit_apart(long.where(f"{by} IS NOT NULL").select("line_id", "at", F.col(kind).alias("units"), f"{by}.*"))
        for kind, by in (("words", "by_word"), ("sentences", "by_sentence"))
    ]
    signs = long.select("line_id", _word_signs("words").alias("signs"))
    compared = pairs[0].union(pairs[1]).distinct().join(signs, "line_id").join(signs.toDF("earlier_id", "earlier_signs"), "earlier_id")
    near = settled(spark, compared.where(F.levenshtein("signs", "earlier_signs", MOST_WORDS) >= 0).select("line_id").distinct())

    decided = firsts.select("line_id", F.col("at").alias("first")).join(near.withColumn("near", F.lit(True)), "line_id", "left")
    gone = lines.select("line_id", "at").join(decided, "line_id").where("near OR at > first")
    return gone.groupBy("at.doc_id").agg(F.collect_set("at.place").alias("removed"))


def without_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    least_sentences: int = LEAST_SENTENCES,
    least_words: int = LEAST_WORDS,
    counted_as: str | None = "n_removed",
) -> DataFrame:
    """`docs` with the repeated lines taken out of text, and their number as a last column.

    Rows stay, with an empty text if all lines go; a null text or doc_id changes nothing. Rows with
    the same doc_id are one document, so that a repeated row loses the same lines as the first. The
    number replaces a column of its name; with None there is no such column and all others stay.
    """
    gone = repeated_lines(spark, docs, least_sentences, least_words).select(F.struct("doc_id", "removed").alias("_gone"))
    # As one column each, the two sides have no names that could clash.
    joined = docs.select(F.struct(*docs.columns).alias("_row")).join(gone, F.col("_row.doc_id") == F.col("_gone.doc_id"), "left")
    places = F.col("_gone.removed")
    kept = F.filter(F.split("_row.text", "\n"), lambda line, i: ~F.array_contains(places, i))
    text = F.when(places.isNull(), F.col("_row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c != counted_as]
    return joined.select(*columns, *([F.when(places.isNull(), 0).otherwise(F.size(places)).alias(counted_as)] if counted_as else []))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    return without_repeated_lines(spark, load(spark, base_dir, "documents"))
