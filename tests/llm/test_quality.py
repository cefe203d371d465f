"""Quality rules: measures against plain Python, accuracies on made votes, odd rows."""

from __future__ import annotations

import random
import re

from vitrina.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple[int, ...]:
    """The five measures, spelled out."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    made = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b c", "a b c a b c", "x x x x", "é#é | <b>\n\né#é | <b> z", "s\x0bt\x1cu\n" * 3]
    texts += ["".join(made.choice(["a", "b", "cc", "|"]) + made.choice([" ", "  ", "\n"]) for _ in range(made.randint(1, 60))) for _ in range(60)]
    rows = quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[m] for m in quality.MEASURES) == measured(texts[row["doc_id"]]), texts[row["doc_id"]]
        n_words, repeated = row["n_words"], row["n_repeat_words"]
        assert row["base_failed"] == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (row["base_failed"] and row["kept"])


def test_accuracies_separate_documents_that_several_rules_reject():
    good, bad = {"a": 1, "b": 1, "c": 1}, {"a": -1, "b": -1, "c": 1}
    learned = quality.estimate([(good, 900), (bad, 80), ({"a": 1, "b": 1, "c": -1}, 20)], ["a", "b", "c"])
    assert learned.probability(good) > 0.9 > 0.1 > learned.probability(bad)
    assert learned.probability({"a": 1, "b": 1, "c": -1}) > 0.5


def test_filter_keeps_rows_as_they_are(spark):
    fine = " ".join(f"word{i}" for i in range(90))
    noise = " ".join(f"w{i}$$$" for i in range(90))
    rows = [(1, fine, 7), (1, fine, 7), (2, noise, 8), (None, fine, 9), (3, None, 1), (4, "short", 2)]
    docs = spark.createDataFrame(rows * 5, "doc_id long, text string, measures int")
    assert sorted(map(str, quality.good_documents(docs).collect())) == sorted(
        map(str, docs.where("text like 'word0 %'").collect()))
    assert quality.good_documents(docs.limit(0)).count() == 0
