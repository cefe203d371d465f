"""Decontamination, languages, toxicity and personal data on small texts made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from vitrina.llm import contamination, language, personal_data, toxicity


def test_matches_are_whole_and_placed(spark):
    passage = [f"Word{k}" for k in range(14)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "tiny item"), (3, None), (4, " ! ")], "item_id long, text string")
    texts = {1: "x y " + ", ".join(passage) + " z", 2: " ".join(passage[:9]), 3: "a TINY-item b", 4: None, 5: "", 6: " ".join(passage[2:12])}
    docs = spark.createDataFrame([(k, t, "old") for k, t in texts.items()], "doc_id long, text string, matches string")
    found = {r["doc_id"]: r for r in contamination.find_matches(docs, items).withColumn("hit", contamination.words_hit(F.col("matches"))).collect()}
    assert {k: [tuple(m) for m in r["matches"]] for k, r in found.items()} == {
        1: [("1", 2, 14)], 2: [], 3: [("2", 1, 2)], 4: [], 5: [], 6: [("1", 0, 10)]}
    assert [found[k]["hit"] for k in range(1, 7)] == [14, 0, 2, 0, 0, 10]
    assert sorted(r["doc_id"] for r in contamination.clean_documents(docs, items).collect()) == [2, 4, 5]
    assert contamination.clean_documents(docs, items.limit(0)).count() == 6


def test_languages_are_told_apart(spark):
    made = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ei"], "cc": ["ж", "ло", "ми"]}
    say = lambda lang: " ".join("".join(made.choices(sounds[lang], k=3)) for _ in range(30))
    train = spark.createDataFrame([(say(x), x) for x in sounds for _ in range(5)] + [(None, "aa"), ("x", None)], "text string, lang string")
    profiles = language.learn(train)
    rows = [(say(x), x) for x in sounds] + [(None, "und"), ("12 !", "und"), ("", "und")]
    found = language.predict(spark.createDataFrame(rows, "text string, lang string"), profiles).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    assert language.predict(train, language.learn(train.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_toxic_words_are_learned_from_document_labels(spark):
    made = random.Random(2)
    say = lambda n: [f"w{made.randrange(60)}" for _ in range(n)]
    rows = []
    for k in range(200):
        words = say(40)
        if k % 4 == 0:
            words[made.randrange(40)] = made.choice(["Grunkle", "grunkles"])
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.fit(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    texts = [("é w1 grunkle, w2",), (" ".join(say(5000)),), (None,), ("",)]
    bad, *clean = toxicity.score(spark.createDataFrame(texts, "text string"), tagger).collect()
    assert bad["score"] > 0.7 and [(s["start"], s["end"]) for s in bad["spans"]] == [(5, 12)]
    assert all(r["score"] < 0.3 and not r["spans"] for r in clean)
    assert toxicity.fit(data, data.limit(0)).base == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> set[tuple[int, int, str]]:
    """The patterns as they are defined, whatever time they take."""
    def holds(kind: str, own: str) -> bool:
        digits = re.sub(r"\D", "", own)
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in own.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    return {(m.start(), m.end(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m[0])}


def test_pattern_finds_match_the_plain_patterns():
    made = random.Random(4)
    for _ in range(4000):
        text = "".join(made.choice("a1.@-+ 29(b") for _ in range(made.randint(0, 40)))
        assert set(personal_data.pattern_spans(text)) == plain_spans(text), text
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    assert personal_data.pattern_spans("a" * 300_000 + "1" * 300_000) == []


def test_repeated_mentions_get_the_same_label(spark):
    text = "Call +420 777 123 457 today. Again: 777 123 457, order 12345678."  # invented number
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = [[(text[s["start"]:s["end"]], s["kind"], s["pattern"]) for s in r["spans"]] for r in personal_data.find_personal_data(rows).collect()]
    assert found == [[("+420 777 123 457", "phone", True), ("777 123 457", "phone", False)], [], []]


def added(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    """What is found beyond the patterns in each text."""
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    return [[(r["text"][s["start"]:s["end"]], s["kind"]) for s in r["spans"] if not s["pattern"]] for r in found]


def test_repeated_mentions_are_found_however_common_their_format_is(spark):
    # Invented numbers.
    texts = [f"Call +1 (415) 555-{k} now. Again: (415) 555-{k}, or later (415) 555-{k}." for k in range(1000, 1400)]
    texts += [f"Parts (415) 555-{k} are sold out." for k in range(2000, 2400)]
    expected = [[(f"415) 555-{k}", "phone")] * 2 for k in range(1000, 1400)] + [[]] * 400
    assert added(spark, texts) == expected
    assert added(spark, texts[:1]) == expected[:1]


def test_a_word_before_a_number_is_enough():
    # Invented numbers; the card numbers have a wrong check digit.
    texts = {
        "My tel. is 777 123 457.": [("777 123 457", "phone")],
        "Paid by card 4111 1111 1111 1112, order 12345678.": [("4111 1111 1111 1112", "card")],
        "Order 777123457, hotel 777123457.": [],
        "777 123 457? Yes, phone 777 123 457, or 777 123 457.": [("777 123 457", "phone")] * 3,
        "tel 777 123 457" + " and 777 123 457" * 30: [("777 123 457", "phone")] * 31,
        "tel 777 123 457" + " and 777 123 457" * 999: [("777 123 457", "phone")] * 1000,
        "Visa 12345678": [],
    }
    for text, expected in texts.items():
        found = personal_data.added_spans(text, personal_data.pattern_spans(text))
        assert [(text[begin:end], kind) for begin, end, kind in found] == expected, text


def test_many_repeats_do_not_outvote_a_pattern_find():
    # Invented number and address.
    for sure, again, kind in (("+420 777 123 457", "777 123 457", "phone"), ("jan.novak@shop.example", "jan.novak", "email")):
        text = f"{sure}{f' or {again}' * 1000}"
        found = personal_data.added_spans(text, personal_data.pattern_spans(text))
        assert [(text[begin:end], k) for begin, end, k in found] == [(again, kind)] * 1000


def test_items_without_an_id_are_matched(spark):
    items = spark.createDataFrame([(None, "a tiny item"), ("b", "other words"), (None, "other words")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "A tiny item!"), (2, "some other words"), (3, "clean")], "doc_id long, text string")
    found = {r["doc_id"]: r["item_ids"] for r in contamination.find_matches(docs, items).collect()}
    assert {k: sorted(map(str, v)) for k, v in found.items()} == {1: ["None"], 2: ["None", "b"], 3: []}
    assert [r["doc_id"] for r in contamination.clean_documents(docs, items).collect()] == [3]


def test_equal_items_cost_as_much_as_one(spark):
    # Made-up benchmark: 500 questions with the same one-word answer, in texts that repeat it.
    items = spark.createDataFrame([(k, "Yes." if k else "no") for k in range(501)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes " * 300), (2, "maybe")], "doc_id long, text string")
    found = contamination.find_matches(docs, items).orderBy("doc_id").collect()
    assert [(len(r["matches"]), len(r["item_ids"])) for r in found] == [(300, 500), (0, 0)]


def test_blocks_of_items_give_the_same_matches(spark, monkeypatch):
    items = spark.createDataFrame([(k, f"made up item {k}") for k in range(4)], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"a made up item {k} and made up item {k + 1}") for k in range(6)], "doc_id long, text string")

    def found():
        rows = contamination.find_matches(docs, items).orderBy("doc_id").collect()
        return [(sorted(map(tuple, r["matches"])), sorted(r["item_ids"])) for r in rows], contamination.clean_documents(docs, items).orderBy("doc_id").collect()

    together = found()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 40)
    assert len(list(contamination.blocks(items, 10))) > 1 and found() == together
    assert [r["doc_id"] for r in together[1]] == [4, 5]
