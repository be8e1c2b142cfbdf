"""The text operators applied to whole tables: functions of (session, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import (fingerprints, hidden_states, minhash_forest, mixing, near_duplicates, packing, passage_quality, personal_data,
                        quality_rules, secret_scan, token_alignment, url_rules)
from strata.llm.text import stored, words

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _remainder(doc_id: str, divisor: int) -> Column:
    """Fixed pseudo-random fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def _span_list(spans: Column, start: str = "start", end: str = "end") -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s[start].cast("string"), s[end].cast("string"))), ",")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words, near-duplicates in different ones."""
    docs = near_duplicates.clustered(_table(spark, sf_dir, "documents").select("doc_id", "text", "source"), shingle_words=4, distance=4)
    return packing.pack(docs, cluster=F.col("cluster"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group of near-duplicates within four bits."""
    found = near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", near_duplicates.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which rule decides on each page's url, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, sf_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of every document under a hidden Markov model and a unigram model; one fold of five is held out of training."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    fold = _remainder("doc_id", 5)
    counts, vocabulary, model = hidden_states.learn(docs.where(fold != 1))
    scores = hidden_states.scored(docs, counts, vocabulary, model)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two folds out of three."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    fold = _remainder("doc_id", 3)
    network = passage_quality.train(docs, _table(spark, sf_dir, "labels").where(fold != 1))
    return passage_quality.scored(docs, network).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of every document, and the output shard of each time that it is taken."""
    docs = _table(spark, sf_dir, "documents")
    sized = stored(mixing.keyed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                                F.xxhash64("doc_id", "source", "size")), "mix-sizes")
    targets = stored(mixing.source_targets(sized), "mix-targets")
    taken = mixing.assign(sized, targets, mixing.draw_blocks(sized, targets))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), F.col("draws.shard").alias("shards"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    rows = quality_rules.measured(_table(spark, sf_dir, "documents"))
    limits = quality_rules.thresholds(rows, _table(spark, sf_dir, "labels"))
    return quality_rules.judged(rows, limits).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.repeated").alias("n_dup_lines"), "m.n_repeat_words",
        quality_rules.base_failed(F.col("m")).alias("base_failed"), "kept")


def _counted(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in kinds]


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the format rules find, and all spans."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.scan(docs, personal_data.train(docs)).select("doc_id", F.col("personal").alias("s"))
    found = found.withColumn("by_rule", F.filter("s", lambda s: s["by_rule"]))
    return found.select("doc_id", *_counted(F.col("by_rule"), personal_data.KINDS),
                        F.sha2(_span_list(F.col("by_rule")), 256).alias("base_sha256"), _span_list(F.col("s")).alias("spans"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known formats, and all spans."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs).select("doc_id", F.col("secrets").alias("s"))
    found = found.withColumn("known", F.filter("s", lambda s: s["kind"] != "entropy"))
    return found.select("doc_id", *_counted(F.col("known"), secret_scan.KINDS[:3]),
                        F.sha2(_span_list(F.col("known")), 256).alias("base_sha256"), _span_list(F.col("s")).alias("spans"))


def _with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``docs`` with ``next``: the ``carried`` columns of the document with the next smaller id; after the last, of the first.

    Documents are dealt into ranges of ids that end at ids in use.  The document at the end of a range is also sent to
    the range above it, where it follows the smallest id; that of the top range goes to the lowest.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx("doc_id", [(i + 1) / ranges for i in range(ranges)], 100 * ranges)).first()[0] or [0]
    top = docs.agg(F.max("doc_id")).first()[0] or 0
    ends = sorted({*ends, top})
    at = F.size(F.filter(F.lit(ends), lambda e: e < F.coalesce("doc_id", F.lit(ends[0]))))
    own = F.struct(at.alias("range"), F.lit(False).alias("guest"))
    above = F.struct(F.pmod(at + 1, F.lit(len(ends))).alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").isin(ends), F.array(own, above)).otherwise(F.array(own))
    order = Window.partitionBy("at.range").orderBy("at.guest", F.desc_nulls_last("doc_id"))
    dealt = docs.withColumn("at", F.explode(places))
    return dealt.withColumn("next", F.lead(F.struct(*carried)).over(order)).where("not at.guest").drop("at")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document, and their likeness."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    pairs = _with_next(marked, ["text", "fingerprint"]).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("other"))
    done = pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "other")
    return done.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       fingerprints.likeness(F.col("fingerprint"), F.col("other")).alias("near_next"))


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, and how usual their links are in the whole table.

    ``tokenizers`` is the folder of their files, on every machine; the environment variable TOKENIZER_DIR names it if it is left out.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    found = token_alignment.aligned(_table(spark, sf_dir, "documents"), *paths)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = stored(found.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    strong = token_alignment.with_link_strength(rows, len(token_alignment.tokenizer(paths[1]).tokens))
    return strong.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")


def shingle_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, which share at least 80% of their four-word shingles; the one with the smallest id is kept."""
    found = minhash_forest.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
