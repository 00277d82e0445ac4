"""Spelling variants against a plain comparison of all words."""

import random

from auditlens.llm import spelling


def is_near(a: str, b: str) -> bool:
    """One character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_all_near_words_are_found(spark):
    chance = random.Random(5)
    words = {"".join(chance.choices("abé", k=chance.randint(6, 8))) for _ in range(700)} | {"aaaaaa", "aaaaaaa", "ababab", "bababa"}
    found = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).select("word", "other").collect()}
    assert found == {(a, b) for a in words for b in words if is_near(a, b)}
    assert found


def test_pivots_are_the_rarest_pair_that_shares_no_character():
    assert spelling.pivots([(0, 5), (1, 1), (2, 5)]) == [0, 2]
    assert sorted(spelling.pivots([(0, 1), (1, 2), (4, 9)])) == [0, 4]


def test_forms_follow_the_most_frequent_near_word(spark):
    # Made-up texts: a word, a slip in it and a slip in the slip.
    texts = ["Station " * 200, "stetion, " * 30 + "STETION", "stetian\n" * 6, "statioñ " * 5, "short " * 9, "rareword", "", None, "ÉTUDIER étudier " * 5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert got == {
        "station": (None, "station", 200, 2, None), "stetion": ("station", "station", 31, 2, 200), "stetian": ("stetion", "station", 6, 1, 31),
        "statioñ": ("station", "station", 5, 1, 200), "Étudier": (None, "Étudier", 5, 1, None), "étudier": (None, "étudier", 5, 1, None)}


def test_no_documents_give_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SPAN", 10)
    text = "alphabet soup " * 50 + "x" * 100
    assert [w for part in spelling.runs(text) for w in part] == ["alphabet", "soup"] * 50 + ["x" * 100]
