"""Token counts against the tokenizer library, and fill-in-the-middle examples against plain slicing."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm import infill, token_counts

# Made-up texts with endings, special strings, marks, odd white space and words without an end.
ODD_TEXTS = [
    None, "", " ", "'", "''", "'s's", "we'll'LL 'rex 'v a", "<|endoftext|>", "a<|endoftext|>b<|x", "<|STARTOFTEXT|>",
    "ΑΣ ΣΑΣ", "İstanbul", "a\x1cb a\x85b a\xa0b", "é é", "a" * 5000, "\U0001f602" * 3000, "'" * 70_000, "ab" * 70_000,
    "1" * 70_000 + "a", "中文" * 40_000, "one two " * 20_000, "Čeština, čárky; háčky!", "\U00032808b",
]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_match_the_tokenizer(spark, sf0001, odd, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    stored = [spark.read.parquet(f"{folder}/documents.parquet").select("text") for folder in (sf0001, odd)]
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").unionByName(stored[0]).unionByName(stored[1])
    for text, n in token_counts.with_token_counts(docs, tokenizer).collect():
        assert n == len(library.encode(text or "", add_special_tokens=False).ids), ascii(text[:80])
    assert token_counts.with_token_counts(docs.limit(0), tokenizer).count() == 0


def test_maps_of_pieces_compose_in_any_grouping(tokenizer):
    compiled = token_counts.transducer(tokenizer)
    pieces = [compiled.state_map(p) for p in ("it'", "ll be ", "un", "believ", "able ", " ", "x")]
    compose, whole = compiled.compose, token_counts.StateMap("", 0, compiled.start)
    left = whole
    for piece in pieces:
        left = compose(left, piece)
    right = pieces[-1]
    for piece in reversed(pieces[:-1]):
        right = compose(piece, right)
    right = compose(whole, right)
    assert left == right
    assert left.tokens + left.end[" "][1] == compiled.count("it'll be unbelievable  x")


def test_forgetting_states_changes_no_count(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    small, text = token_counts.Transducer(tokenizer), "some words, some more words"
    assert [small.count(text) for _ in range(3)] == [token_counts.transducer(tokenizer).count(text)] * 3


def test_words_that_keep_coming_are_read_once(tokenizer, monkeypatch):
    read, texts = token_counts.read, []
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    monkeypatch.setattr(token_counts, "read", lambda state, text: texts.append(text) or read(state, text))
    small = token_counts.Transducer(tokenizer)
    for n in range(20):
        small.count(f" often rare{n} ")
    assert texts.count("often ") == 1 and texts.count("rare7 ") == 1


def test_texts_are_cut_at_lines_and_restored(spark, odd):
    made = [(-1, None), (-2, ""), (-3, "\n\n\r\n"), (-4, "a <S> b"), (-5, "x\ny" * 9), (-5, "x\ny" * 9), (None, "a\nb"), (-6, "\U0001f602\n" * 50)]
    docs = spark.createDataFrame(made, "doc_id long, text string").unionByName(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"))
    docs = docs.withColumn("form", F.lit("clashing name"))
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    for row in found:
        text = row["text"] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        forms = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "plain": text}
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if draws[3] % 100 < 50 else "psm"
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row["units"], row["form"], row["output"], row["back"]) == (len(units), form, forms[form], text)
        assert (row["prefix_chars"], row["middle_chars"]) == sizes
    assert {r["form"] for r in found} == {"psm", "spm", "plain"}
    assert infill.fill_in_middle(docs, share=0).where("form <> 'plain' OR output <> coalesce(text, '')").count() == 0
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
