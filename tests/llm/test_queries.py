"""The operators on stored tables: compact columns against plain definitions, and the whole pipeline."""

from __future__ import annotations

import hashlib
import re
import zlib

import corpus_pipeline
import pytest

from vitrina.llm import queries


def documents(spark, data: str) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_benchmark_passages(spark, odd):
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict[tuple, set] = {}
    for item in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        own = words(item["text"])
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(item["item_id"])
    sizes, texts = {len(w) for w in windows}, documents(spark, odd)
    for row in queries.find_benchmark_passages(spark, odd).collect():
        own, hit, items = words(texts[row["doc_id"]]), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                found = windows.get(tuple(own[at:at + size]))
                if found:
                    hit |= set(range(at, at + size))
                    items |= found
        names = ",".join(sorted(str(i) for i in items if i is not None))
        assert tuple(row) == (row["doc_id"], len(own), len(hit), len(items), hashlib.sha256(names.encode()).hexdigest(), bool(hit))


def test_learned_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    langs = {r["doc_id"]: r["lang"] for r in docs.collect()}
    guesses = [r for r in queries.identify_languages(spark, sf001).collect() if r["held_out"] and langs[r["doc_id"]]]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in guesses) > 0.95 * len(guesses) > 100
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = queries.score_toxicity(spark, sf001).collect()
    assert all(r["held_out"] == held_out(r["doc_id"]) and r["predicted"] == (r["score"] >= 0.7) for r in scored)
    told = [(toxic[r["doc_id"]], r["predicted"]) for r in scored if r["held_out"] and toxic.get(r["doc_id"]) is not None]
    assert sum(t and p for t, p in told) > 0.6 * sum(t for t, _ in told) > 0 and not any(p and not t for t, p in told)


@pytest.mark.parametrize("query", [
    queries.mix_documents, queries.shard_documents, queries.judge_quality, queries.group_near_duplicates, queries.list_personal_data,
    queries.remove_repeated_passages, queries.count_tokens, queries.cut_for_infilling,
])
def test_one_row_for_each_document(spark, odd, query):
    found = query(spark, odd).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in found) == sorted(documents(spark, odd))


def test_pipeline_keeps_whole_documents_and_places_them(spark, sf0001):
    kept, before = corpus_pipeline.run(spark, sf0001), spark.read.parquet(f"{sf0001}/documents.parquet")
    assert kept.columns == [*before.columns, "slot", "shard"]
    ids = {r["doc_id"]: r["text"] for r in kept.collect()}
    texts = documents(spark, sf0001)
    assert 0 < len(ids) < len(texts) and all(texts[k] == text for k, text in ids.items())
    assert kept.where("shard IS NULL").count() == 0
