"""Repeated passages and near-duplicate groups against brute force on made texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vitrina.llm import near_duplicates, repeats


def made_texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Texts of invented words with copies, edited copies and shared passages."""
    made = random.Random(seed)
    vocabulary = ["".join(made.choice("abcdeé") for _ in range(made.randint(1, 6))) for _ in range(400)]
    say = lambda n: [made.choice(vocabulary) for _ in range(n)]
    passages, rows = [say(15) for _ in range(3)], []
    for i in range(40):
        words = say(made.randint(20, 80))
        for copy in range(made.choice([1, 1, 2, 6])):
            edited = list(words)
            for _ in range(copy):
                edited[made.randrange(len(edited))] = made.choice(vocabulary)
            if made.random() < 0.3:
                edited[5:5] = made.choice(passages)
            rows.append((len(rows) * 3, " ".join(edited)))
    rows += [(i, t) for i, t in enumerate([None, "", " ", "one", "ONE", "two words", "ab" * 300, "ba" * 200, "x" * 49, "x" * 50, "x" * 50], 1000)]
    made.shuffle(rows)
    return rows


def test_removed_bytes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2_000)
    rows = made_texts(5)
    for i, c in enumerate("0123456789-=_.* "):  # the same parts in another order
        rows += [(2000 + 2 * i + k, c * 20 + a + c * 20 + b + c * 20) for k, (a, b) in enumerate(["ab", "ba"])]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    earlier: set[bytes] = set()
    for doc, text in sorted(rows):
        value = (text or "").encode()
        strings = [value[k:k + 50] for k in range(len(value) - 49)]
        covered = {k + j for k, s in enumerate(strings) if s in earlier for j in range(50)}
        earlier.update(strings)
        assert bytes(found[doc]["kept"]) == bytes(c for k, c in enumerate(value) if k not in covered), doc
        assert sum(s["end"] - s["start"] for s in found[doc]["spans"]) == len(covered)
    assert len(found) == len(rows)


def test_texts_with_null_ids_keep_all_bytes(spark):
    docs = spark.createDataFrame([(None, "y" * 80), (1, "y" * 80), (2, "y" * 80)], "doc_id long, text string")
    assert {r["doc_id"]: len(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == {None: 80, 1: 80, 2: 0}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_rows_with_one_id_keep_their_own_text(spark):
    passage, unique = "a passage of an earlier document " * 3, "".join(map(chr, range(32, 127)))
    docs = spark.createDataFrame([(1, passage), (2, passage), (2, unique), (2, "x" * 20), (2, None)], "doc_id long, text string")
    found = sorted(bytes(r["kept"]).decode() for r in repeats.remove_repeats(docs).where("doc_id = 2").collect())
    assert found == ["", "", unique, "x" * 20]


def components(rows, words: int, threshold: float) -> dict[int, int]:
    sets = {}
    for doc, text in rows:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


@pytest.mark.parametrize("limit", [1_000_000, 600])
def test_groups_match_brute_force_also_when_nodes_branch(spark, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", limit)
    monkeypatch.setattr(near_duplicates, "LEAST_WEIGHT", 1)
    rows = made_texts(8)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = near_duplicates.near_duplicates(docs, words=3, threshold=0.8).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(rows, 3, 0.8)


def test_each_near_copy_is_found_among_many_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 250)
    monkeypatch.setattr(near_duplicates, "LEVELS", 0)
    monkeypatch.setattr(near_duplicates, "LEAST_WEIGHT", 1)
    template, rows = [f"t{k}" for k in range(38)], []
    for page in range(100):
        own = [f"p{page}x{k}" for k in range(6)]
        rows += [(page, " ".join(template + own)), (1000 + page, " ".join([*template[:9], "edited", *template[10:], *own]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, threshold=0.8).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(rows, 3, 0.8) == {i: i % 1000 for i, _ in rows}


def test_first_documents_stay_unchanged(spark):
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(5, text, 1), (2, text, 2), (9, text + " more", 3), (None, text, 4), (7, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    assert sorted(near_duplicates.first_documents(docs).collect(), key=lambda r: r["digest"]) == [
        r for r in docs.collect() if r["digest"] in (2, 4, 5, 6)]
    assert near_duplicates.first_documents(docs.limit(0)).count() == 0


def test_overlap_is_exact_at_the_threshold():
    base = np.arange(100, dtype=np.uint64)
    assert list(near_duplicates.compare([base, base[:85], base[:84]], 0.85)) == [0, 0, 0]
    assert len(set(near_duplicates.compare([base, base[:84]], 0.85))) == 2
