"""Quality rules whose cutoffs keep good documents, by proof rather than by taste.

Every document gets a few counts. For each rule (a count ratio that is high in
bad text) and each stratum, labelled documents that no rule has seen serve as
holdout. A cutoff is admissible if the exact binomial upper bound on the share
of good documents that it rejects stays within that rule's part of the allowed
share. The error level is split over rules and strata, so that all bounds hold
together. The cutoffs of one rule need no split: they are tested from the
loosest down to the first that fails. Of the admissible cutoffs, the one that best
tells bad from good documents is used; where labels are too few to prove
anything, the rule stays off.

DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.marks import marked, marks
from auditlens.session import scratch_path

MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
MIN_WORDS = 50
#: Cutoffs tried for every rule: 0.02 times powers of 1.4, up to about 50.
CUTOFFS = [0.02 * 1.4 ** k for k in range(24)]
#: Rules: what is divided by what; a document fails if the ratio exceeds the cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to ``docs``; a null text counts as empty.

    Words are runs of characters that are no ASCII white space. A word is
    repeated if a window of three words that holds it occurs twice in the text.
    To find such windows, their hashes are sorted with the position in the low
    bits; equal neighbours are then compared by their full hash.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S"))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(text, r"\s+"), ""),
        "_lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_exclamations": F.regexp_count(text, F.lit("!")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_words": F.transform("_words", lambda w: F.xxhash64(w)),
        "_low": F.expr("shiftleft(1L, cast(ceil(log2(size(_words) + 2)) as int)) - 1"),
    }).drop("_lines")
    out = out.withColumn("_windows", F.expr(
        "transform(if(n_words < 3, array(), sequence(0, cast(n_words as int) - 3)),"
        " i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))"))
    out = out.withColumn("_sorted", F.expr("sort_array(transform(_windows, (h, i) -> (h & ~_low) | i))"))
    same = "coalesce(get(_windows, cast(k & _low as int)) = get(_windows, cast(get(_sorted, i {}) & _low as int)), false)"
    out = out.withColumn("_repeated", F.expr(f"filter(_sorted, (k, i) -> {same.format('+ 1')} or {same.format('- 1')})"))
    covered = "flatten(transform(_repeated, k -> array(k & _low, (k & _low) + 1, (k & _low) + 2)))"
    return (out.withColumn("n_repeat_words", F.expr(f"cast(size(array_distinct({covered})) as long)"))
            .drop("_words", "_low", "_windows", "_sorted", "_repeated"))


def base_failed() -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1 (Stirling's series at x + 8)."""
    y = x + 8
    shift = sum((F.log(x + k) for k in range(1, 8)), F.log(x))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - shift


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """ln P(X <= k) for X binomial(n, p) and k < n * p, summed from k downwards until terms vanish."""
    largest = (log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
               + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    terms = F.least(k, 50 + 20 * F.sqrt(n * p)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct(term.alias("term"), (state["sum"] + state["term"]).alias("sum"))

    return largest + F.log(F.aggregate(F.sequence(F.lit(0), terms), start, add)["sum"])


def rule_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str = "lang",
                 max_false_rejection: float = MAX_FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row per stratum with a map from rule to cutoff; rules without an admissible cutoff are absent.

    ``labels`` has doc_id and quality (1 good, 0 bad); a document labelled both
    ways counts as good, null labels don't count.
    """
    held = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ratios = F.array(*[F.struct(F.lit(rule).alias("rule"), (F.col(a) / F.greatest(F.col(b), F.lit(1))).alias("ratio"))
                       for rule, (a, b) in RULES.items()])
    grid = F.array(*map(F.lit, CUTOFFS))
    rows = (counted.where(~base_failed()).join(held, "doc_id")
            .select(F.coalesce(stratum, F.lit("")).alias("stratum"), "quality", F.explode(ratios).alias("r"))
            .select("stratum", "quality", "r.rule", F.size(F.filter(grid, lambda c: F.col("r.ratio") > c)).alias("above")))
    per = rows.groupBy("stratum", "rule", "above").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    levels = per.groupBy("stratum", "rule").agg(F.collect_list(F.struct("above", "good", "bad")).alias("per"))
    total = lambda which, least: F.aggregate(F.filter("per", lambda x: x["above"] > least), F.lit(0).cast("long"),
                                             lambda s, x: s + x[which])
    tried = levels.select("stratum", "rule", "per", F.posexplode(grid).alias("at", "cutoff")).select(
        "stratum", "rule", "cutoff", total("good", F.lit(-1)).alias("n"), total("bad", F.lit(-1)).alias("n_bad"),
        total("good", F.col("at")).alias("k"), total("bad", F.col("at")).alias("k_bad"))
    strata = levels.select(F.count_distinct("stratum")).first()[0]
    share = max_false_rejection / len(RULES)
    # A tighter cutoff rejects all that a looser one does, so those that pass are just the ones before the first that fails.
    gain = F.col("k_bad") / F.greatest("n_bad", F.lit(1)) - F.col("k") / F.col("n")
    safe = (tried.where((F.col("k") < F.col("n") * share) & (F.col("k_bad") > 0) & (gain > 0))
            .where(log_binomial_tail(F.col("k"), F.col("n"), share)
                   <= F.log(F.lit(error_level / (len(RULES) * max(strata, 1))))))
    best = safe.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts of every document, base_failed, kept, and failed_rules, the rules whose cutoff it exceeds.

    ``docs`` has doc_id, text and the stratum column; further columns are
    ignored. A null or empty text has no words and fails. Null strata are a
    stratum of their own. Without labels only the base rules decide. Repeated
    rows are judged alike and stay.
    """
    path = scratch_path(docs.sparkSession, "text-counts")
    text_counts(docs.select("doc_id", "text", stratum)).drop("text").write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    cutoffs = rule_cutoffs(counted, labels, stratum)
    exceeds = F.array_compact(F.array(*[
        F.when(F.col(a) / F.greatest(F.col(b), F.lit(1)) > F.element_at("cutoffs", F.lit(rule)), F.lit(rule))
        for rule, (a, b) in RULES.items()]))
    # One small map for all: a stratum has cutoffs only if it has over a thousand labelled documents.
    by_stratum = cutoffs.agg(F.map_from_entries(F.collect_list(F.struct("stratum", "cutoffs"))).alias("all")).scalar()
    judged = (counted.withColumn("cutoffs", F.element_at(by_stratum, F.coalesce(stratum, F.lit(""))))
              .withColumn("failed_rules", F.coalesce(exceeds, F.array().cast("array<string>")))
              .withColumn("base_failed", base_failed()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose document passes all rules, with their columns unchanged.

    Rows that share a doc_id are one document, and so are all rows without one; it
    goes if any of them fails.
    """
    path = scratch_path(docs.sparkSession, "rejected-documents")
    judge_documents(docs, labels, stratum).where("not kept").select(F.col("doc_id").alias("rejected")).distinct().write.parquet(path)
    rejected = docs.sparkSession.read.parquet(path)
    # Most documents that stay are known by the marks where they are read, and their texts are not shuffled.
    may_fail = marked(marks(rejected.select(F.xxhash64("rejected").alias("key"))), F.xxhash64(docs["doc_id"]))
    checked = docs.where(may_fail).join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected"]), "left_anti")
    return checked.union(docs.where(~may_fail))
