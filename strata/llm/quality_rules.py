"""Quality rules whose thresholds limit how many good documents they reject.

Each rule compares one share of a text with a cutoff.  Labelled documents decide
the cutoff per stratum (language): going from lenient to strict, a cutoff counts
as safe while an exact binomial test shows that it rejects at most a given share
of good documents.  The error level is divided among all rules and strata
(Bonferroni), and each rule's cutoffs are tested in a fixed order, which needs no
further correction.  Of the safe cutoffs the one that catches most bad documents
is taken, the most lenient of equals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.exact import binomial_at_most
from strata.llm.text import let, stored, words

#: Candidate cutoffs of every rule, as shares of the text, from lenient to strict.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)
RULES = ("symbol_share", "repeated_line_share", "repeated_word_share", "capital_share")
#: All rules together may reject this share of the good documents of a stratum ...
FALSE_REJECTIONS = 0.02
#: ... but for this probability.
ERROR_LEVEL = 0.05
_INDEX_BITS = 30


def _repeated_words(w: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    Sorting (34 bits of hash, position) brings windows that may be equal together; those are compared in full.
    """
    window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    mask = F.lit((1 << _INDEX_BITS) - 1).cast("bigint")
    coded = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: window(i).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("bigint")))
    short = lambda c: F.shiftright(c, _INDEX_BITS)

    def candidates(s: Column) -> Column:
        return F.filter(s, lambda c, i: (short(c) == short(F.get(s, i - 1))) | (short(c) == short(F.get(s, i + 1))))

    def positions(s: Column) -> Column:
        same = lambda c, o: F.coalesce(c["h"] == o["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda c, i: same(c, F.get(s, i - 1)) | same(c, F.get(s, i + 1))), lambda c: c["i"]))

    def covered(p: Column) -> Column:
        return F.aggregate(F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(3)), F.lit(3))),
                           F.lit(0).cast("bigint"), lambda n, x: n + x)

    full = F.transform(let(F.sort_array(coded), candidates), lambda c: let(
        c.bitwiseAND(mask).cast("int"), lambda i: F.struct(window(i).alias("h"), i.alias("i"))))
    return F.when(F.size(w) > 3, let(let(F.sort_array(full), positions), covered)).otherwise(F.lit(0).cast("bigint"))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules are built on; all zero for NULL and wordless texts."""
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            without(r"[#*$%&|<>]").cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("all"),
                                          (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"))).alias("lines"),
            _repeated_words(w).alias("n_repeat_words"),
            without(r"\p{Lu}").cast("bigint").alias("n_capitals"))

    return let(words(text), counts)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeated."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def _shares(m: Column) -> dict[str, Column]:
    per = lambda n, total: n / F.greatest(total, F.lit(1))
    return {"symbol_share": per(m["n_symbols"], m["word_chars"]), "repeated_line_share": per(m["lines"]["repeated"], m["lines"]["all"]),
            "repeated_word_share": per(m["n_repeat_words"], m["n_words"]), "capital_share": per(m["n_capitals"], m["word_chars"])}


def measured(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One stored row per document: ``row`` (its columns ``keep``, ``doc_id`` among them), ``stratum`` and ``m``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; a NULL language is a stratum of its own.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    return stored(docs.select(row, F.coalesce("lang", F.lit("")).alias("stratum"), measures(F.col("text")).alias("m")), "quality-measures")


def thresholds(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``stratum`` with at least one safe cutoff, and a column per rule (NULL: the rule rejects nothing there).

    ``rows`` come from ``measured``; ``labels`` has ``doc_id`` and ``quality``: 1 good, 0 bad, anything else ignored.
    A stratum needs hundreds of good documents before any cutoff is safe, so the table stays far smaller than the labels.
    Every labelled id is one piece of evidence, however many labels or documents carry it: contradictory labels are left
    out, and of different documents with one id the first by stratum and counts stands for it.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
    matched = rows.select(F.col("row.doc_id").alias("doc_id"), "stratum", "m").join(known.where("quality = highest"), "doc_id")
    labelled = matched.groupBy("doc_id").agg(F.min(F.struct("stratum", "m")).alias("d"), F.first("quality").alias("quality")).select("quality", "d.*")
    rejected = [F.struct(F.lit(name).alias("rule"), F.lit(c).alias("cutoff"), (share > c).alias("hit"))
                for name, share in _shares(F.col("m")).items() for c in CUTOFFS]
    tried = labelled.select("stratum", "quality", F.explode(F.array(*rejected)).alias("r"))
    tests = tried.groupBy("stratum", "r.rule", "r.cutoff").agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if((F.col("quality") == 1) & F.col("r.hit")).alias("good_hit"),
        F.count_if((F.col("quality") == 0) & F.col("r.hit")).alias("caught"))
    strata = F.size(F.collect_set("stratum").over(Window.partitionBy()))
    surely = binomial_at_most(F.col("good_hit"), F.col("good"), FALSE_REJECTIONS / len(RULES)) <= ERROR_LEVEL / (len(RULES) * strata)
    so_far = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    safe = tests.withColumn("safe", surely).withColumn("safe", F.min("safe").over(so_far)).where("safe and caught > 0")
    best = safe.groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("caught", "cutoff")).alias("cutoff"))
    return stored(best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")), "quality-thresholds")


def verdict(m: Column, limits: dict[str, Column]) -> Column:
    """True to keep: the base checks pass and no share is above its stratum's limit."""
    over = [F.coalesce(share > limits[name], F.lit(False)) for name, share in _shares(m).items()]
    bad = base_failed(m)
    for o in over:
        bad = bad | o
    return ~bad


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` of ``measured`` with ``kept``: whether the rules keep the document.  Repeated rows are judged alike."""
    kept = verdict(F.col("m"), {name: F.col(name) for name in RULES})
    return rows.join(F.broadcast(limits), "stratum", "left").select("row", "m", kept.alias("kept"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns.  Every text is measured once."""
    rows = measured(docs, docs.columns)
    return judged(rows, thresholds(rows, labels)).where("kept").select("row.*")
