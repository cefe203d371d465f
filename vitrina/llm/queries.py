"""The operators of this package applied to whole stored tables.

Each function takes the session and the folder of the tables. The operators keep their own, richer
results; these queries derive compact columns from them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (
    contamination,
    infill,
    language,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    sharding,
    token_counts,
    toxicity,
    url_filter,
)
from vitrina.sources.tables import read_table

#: Sites that are let in or kept out, with their subdomains.
SITE_RULES = (
    url_filter.site_rule(url_filter.BLOCK, "net/"),
    url_filter.site_rule(url_filter.ALLOW, "example.net/en/"),
    url_filter.site_rule(url_filter.BLOCK, "example.com/de/"),
    url_filter.site_rule(url_filter.ALLOW, "org/fr/"),
)
#: Hosts of link farms, for URLs that no site rule covers, with a path and without one.
SPAM_RULES = tuple(url_filter.Rule(name, url_filter.BLOCK, f"*{name}*{path}")
                   for name in ("spam", "casino", "free-download") for path in ("/**", ""))
#: File in the folder that the environment variable TOKENIZER_DIR names, and the longest text that a model reads at once.
TOKENIZER, TOKEN_LIMIT = "word_bpe_49k.json", 2048
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training, by a checksum of its id; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    sized, plan = mixing.mix(read_table(spark, data_dir, "documents"))
    taken = F.col("size") * mixing.times_taken(F.col("ticket"), F.col("cuts"))
    return mixing.with_source(sized, plan).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, "url", SITE_RULES, SPAM_RULES).drop("url")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return sharding.place(read_table(spark, data_dir, "documents"), "doc_id", SHARDS)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, probability of good quality and decision for every document."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words are benchmark passages, and of how many items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_matches(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("item_ids"))
    return found.select(
        "doc_id", "n_words", contamination.words_hit(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return language.predict(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles that overlap by 85 %."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, words=3, threshold=0.85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score(docs.withColumn("held_out", held_out()), tagger)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))


def list_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of pattern finds by kind, and all spans, for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    patterns = F.filter("spans", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(patterns, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS),
                        F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat an earlier one, and a checksum of the others."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is longer than a model reads at once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def cut_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with checksums of the example and of the text made from it."""
    cut = infill.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = infill.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
