"""Remove lines that repeat, wholly or nearly, an earlier line of the corpus.

Two lines match if the Jaccard similarity of their word sets is at least 0.8.
Below four words only equal sets do. All matches are found, by an exact
set-similarity join:

* Lines of the same word set are settled first, so that a line repeated a
  million times is compared once.
* The words of a line are ordered from rare to common. Two matching lines must
  share a word among the first fifth of each (prefix filter), near enough to
  the front to leave room for the overlap (positional filter), and have similar
  sizes (length filter). A 128-bit parity signature bounds the number of words
  by which two lines differ, without loss.
* Lines that share a word are first held against the earliest of them. Only
  lines unlike that one meet all others. Each line is then compared with its
  earliest likely match alone, so a large group of variants of one line costs
  one comparison each. Lines that don't match it after the exact check are
  compared with all their others in a second pass.

DataFrame functions only. Words are compared by 56 bits of their hashes or more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.marks import in_order, marked, marks, stored

LEAST_UNEQUAL = 4  # words of the smallest set that matches another one
COUNTERS = 1 << 21
AT = ["doc_id", "line"]


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _words(text: str | Column) -> Column:
    """Words of a text; the blank left by outer or double white space is none."""
    spaced = text
    for white in "\n\t\r\f\v":  # far cheaper than translate() where a character is absent
        spaced = F.replace(spaced, F.lit(white), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _word_set(content: str) -> Column:
    """Distinct words of a line as hashes."""
    return F.array_distinct(F.transform(_words(content), lambda w: F.xxhash64(w)))


def _rarity(docs: DataFrame) -> DataFrame:
    """One row with a number for each word counter: three times the binary logarithm of its count.

    Words share a fixed number of counters, so frequent words stand out at any
    vocabulary size. The order that results only has to be the same everywhere.
    """
    words = docs.select(F.explode(_words("text")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(COUNTERS - 1).cast("int").alias("place")).count()
    every = docs.sparkSession.range(COUNTERS).select(F.col("id").cast("int").alias("place"))
    level = F.coalesce(F.round(3 * F.log2("count")), F.lit(0)).cast("byte")
    return in_order(every.join(stored(counts, "word-counts"), "place", "left").select("place", level.alias("value")))


def _prefixes(docs: DataFrame) -> DataFrame:
    """Of every line: place, identity of its word set, number of different words, signature and the rare words at its front.

    A word becomes one number, rarity above 56 bits of its hash. Without nulls among
    them, Spark sorts these numbers as plain longs.
    """
    ordered = F.expr(f"array_distinct(sort_array(transform(words, w -> (w & {(1 << 56) - 1}L)"
                     f" | shiftleft(cast(get(levels, cast(w & {COUNTERS - 1} as int)) as long), 56))))")
    # Bit 6 of a word says which half of the signature it changes; `bits` is both halves, one xor the other.
    bits = F.expr("aggregate(ordered, 0L, (s, w) -> s ^ shiftleft(1L, cast(w & 63 as int)))")
    upper = F.expr("aggregate(ordered, 0L, (s, w) -> s ^ shiftleft((w >> 6) & 1L, cast(w & 63 as int)))")
    front = F.expr("transform(slice(ordered, 1, size(ordered) - cast((4 * size(ordered) + 4) div 5 as int) + 1),"
                   " w -> w & 4294967295L)")
    return (_lines(docs).withColumn("levels", _rarity(docs).scalar())
            .select(*AT, "levels", F.transform(_words("content"), lambda w: F.xxhash64(w)).alias("words"))
            .select(*AT, ordered.alias("ordered"))
            .select(*AT, F.xxhash64("ordered").alias("key"), F.size("ordered").alias("size"), bits.alias("bits"), upper.alias("upper"),
                    front.alias("front")))


def _fronts(lines: DataFrame) -> DataFrame:
    """One row for every word at the front of a line that may match one of another word set."""
    known = " and ".join(f"{name} is not null" for name in (*AT, "size", "bits", "upper"))
    return (lines.where(known).where(F.col("size") >= LEAST_UNEQUAL)
            .select(*AT, "size", "bits", "upper", F.posexplode("front").alias("position", "word")).where("word is not null"))


def _may_match(late: str, early: str) -> Column:
    """Whether a line may match an earlier one, by place, sizes, positions of the shared word and signatures."""
    return F.expr(f"""({early}.doc_id < {late}.doc_id or {early}.doc_id = {late}.doc_id and {early}.line < {late}.line)
        and 5 * least({late}.size, {early}.size) >= 4 * greatest({late}.size, {early}.size)
        and 9 * least({late}.size - {late}.position, {early}.size - {early}.position) >= 4 * ({late}.size + {early}.size)
        and 9 * (bit_count({late}.upper ^ {early}.upper)
                 + bit_count({late}.upper ^ {late}.bits ^ {early}.upper ^ {early}.bits)) <= {late}.size + {early}.size""")


def _matches(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The later lines of those pairs (doc_id, line, early_doc, early_line) whose word sets match.

    Marks find nearly all other lines where they are read, so that whole texts are not shuffled.
    """
    involved = pairs.select(*AT).union(pairs.select("early_doc", "early_line"))
    known = marks(involved.select(F.xxhash64(*AT).alias("key")))
    words = stored(_lines(docs).where(marked(known, F.xxhash64(*AT))).select(*AT, _word_set("content").alias("words"))
                    .join(involved.distinct(), AT, "left_semi").dropDuplicates(AT), "lines-to-compare")
    early = words.select(F.col("doc_id").alias("early_doc"), F.col("line").alias("early_line"), F.col("words").alias("early_words"))
    shared = F.size(F.array_intersect("words", "early_words"))
    return (pairs.join(words, AT).join(early, ["early_doc", "early_line"])
            .where(9 * shared >= 4 * (F.size("words") + F.size("early_words"))).select(*AT).distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (doc_id, line from 0) of all lines that match an earlier line; earlier is by doc_id, then line."""
    lines = stored(_prefixes(docs), "line-prefixes").where("size > 0")
    first = lines.groupBy("key", "bits").agg(F.min(F.struct(*AT)).alias("first"))
    is_first = F.struct(*AT) == F.col("first")
    placed = stored(lines.join(first, ["key", "bits"]).select(
        *AT, "size", "bits", "upper", F.when(is_first, F.col("front")).alias("front")), "placed-lines")
    copies = placed.where("front is null").select(*AT)
    firsts = placed.where("front is not null")

    # Dealt by word once; the aggregate and both joins below use the same shuffle, as all see the same filter.
    fronts = _fronts(firsts)
    dealt = fronts.repartition("word")
    earliest = dealt.groupBy("word").agg(F.min(F.struct(*AT, "size", "bits", "upper", "position")).alias("early"))
    near = F.coalesce(_may_match("f", "early"), F.lit(False))
    late = dealt.alias("f").join(earliest, "word").select("f.*", "early", near.alias("near"))
    with_first = late.where("near").select(*AT, F.struct("early.doc_id", "early.line").alias("early"), F.lit(True).alias("near"))
    with_all = (late.where("not near").alias("l").join(dealt.alias("e"), "word").where(_may_match("l", "e"))
                .select("l.doc_id", "l.line", F.struct("e.doc_id", "e.line").alias("early"), F.lit(False).alias("near")))
    # One candidate settles most lines. The others are compared with all of theirs below.
    likely = stored(with_first.union(with_all).groupBy(*AT).agg(
        F.min("early").alias("early"), (F.max("near") | (F.min("early") != F.max("early"))).alias("more")), "likely-matches")
    matched = stored(_matches(docs, likely.select(*AT, F.col("early.doc_id").alias("early_doc"), F.col("early.line").alias("early_line"))),
                      "line-matches")

    open_lines = stored(likely.where("more").select(*AT).join(matched, AT, "left_anti"), "open-lines")
    open_fronts = stored(_fronts(firsts.join(open_lines, AT, "left_semi")), "open-fronts")
    is_open = marked(marks(open_fronts.select(F.xxhash64("word").alias("key"))), F.xxhash64("word"))
    again = stored(open_fronts.alias("l").join(fronts.where(is_open).alias("e"), "word").where(_may_match("l", "e"))
                    .select("l.doc_id", "l.line", F.col("e.doc_id").alias("early_doc"), F.col("e.line").alias("early_line"))
                    .distinct(), "more-line-pairs")
    return copies.union(matched) if again.isEmpty() else copies.union(matched).union(_matches(docs, again))


def remove_repeated_lines(docs: DataFrame, keep_scraps: bool = True) -> DataFrame:
    """``docs`` without the lines that match an earlier line of the corpus; all columns stay.

    Lines without a word are never removed. A text whose lines all go becomes
    empty; a null text stays null. Rows that share a doc_id count as one document
    and lose the same lines; rows without one come first and stay whole. Where
    present, n_chars is updated for texts that lose lines. ``docs`` needs doc_id
    and text; its other columns may have any names.

    All rows stay, unless ``keep_scraps`` is false. Then copies of earlier texts
    go whole: those that lose at least four fifths of their characters and keep
    only lines too short to match after a small change.
    """
    doc_id, lost = (name + "_" * (1 + max(map(len, docs.columns))) for name in ("doc_id", "lost"))  # no column has these names
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias(doc_id)).agg(F.collect_set("line").alias(lost))
    gone = stored(gone, "repeated-lines")
    # Documents that surely lose nothing are passed on where they are read.
    loses = F.coalesce(marked(marks(gone.select(F.xxhash64(doc_id).alias("key"))), F.xxhash64(docs["doc_id"].cast("long"))), F.lit(True))
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(lost, i))
    out = docs.where(loses).join(gone, docs["doc_id"] == gone[doc_id], "left")
    if not keep_scraps:
        long = F.exists(left, lambda x: F.size(F.array_distinct(_words(x))) > LEAST_UNEQUAL)
        scrap = ~long & (5 * F.length(F.array_join(left, "\n")) <= F.length("text"))
        out = out.where(F.col(lost).isNull() | ~F.coalesce(scrap, F.lit(False)))
    out = out.withColumn("text", F.when(F.col(lost).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(lost).isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(docs.columns).union(docs.where(~loses))
