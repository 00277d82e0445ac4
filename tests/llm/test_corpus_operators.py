"""Corpus operators against plain versions, on small made-up texts with odd rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditlens.llm import (jobs, language, line_dedup, near_duplicates, packing, personal_data, pieces, quality_classifier, quality_rules, toxicity,
                           vector_search)

SCHEMA = "doc_id long, text string, lang string, line string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    rows = [(i, "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(6)), "en", "x") for i in range(20)]
    rows += [(20, rows[0][1], "en", None), (21, rows[1][1] + " more", None, "y"), (22, None, "en", "z"), (23, "", None, None), (24, "a" * 50_000, "en", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_packing_is_whole_and_gapless(docs):
    rows = packing.pack_documents(docs).orderBy("sequence_id", "offset").collect()
    assert {r["doc_id"] for r in rows} == set(range(25))
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= packing.CAPACITY


def test_special_tokens_in_texts_are_encoded_as_such():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.byte_bpe(file.read())
    for text in ("one  <|endoftext|>  two\n", "<|endoftext|><|endoftext|>", "<|endoftext", "plain text", "a" + " " * 1_000_000 + "b"):
        assert packing.token_ids(encoder, text).tolist() == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_pieces_decode_to_the_text(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert {r["doc_id"]: r["decoded"] for r in pieces.encode_documents(docs).collect()} == texts


def test_pieces_are_those_of_the_library():
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = pieces.ChunkTable(file.read())
    library, rng = table.library, random.Random(2)
    assert isinstance(library, sentencepiece.SentencePieceProcessor)
    texts = ["a ", " ", "  ", "a  b ", "▁", "a▁", *("".join(rng.choices("ab é\n1▁ ", k=rng.randint(1, 9))) for _ in range(3000))]
    for text, (ids, n, decoded) in zip(texts, table.encode(texts)):
        own = library.encode(text)
        assert ([int(i) for i in ids.split()], n, decoded) == (own, len(own), library.decode(own)), repr(text)


def test_quality_score_does_not_depend_on_the_next_text():
    texts = [b"one two", b"", b"three " * 150, b"four"]
    for order in (texts, texts[::-1]):
        x, at = quality_classifier.passages(np.frombuffer(b"".join(order), np.uint8), np.cumsum([0, *map(len, order)]))
        for text, low, high in zip(order, at, at[1:]):
            own, _ = quality_classifier.passages(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            assert (x[low:high] == own).all()


def test_lines_of_words_with_equal_short_hashes_stay(spark):
    # These two words have the same 32-bit hash.
    rows = [(0, "entry-116648"), (1, "entry-50491"), (2, "entry-50491")]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[1], (2, "")]


def test_line_removal_equals_a_comparison_of_all_lines(spark):
    rng = random.Random(8)
    lines = [rng.choices("abcdefghijklm", k=rng.randint(1, 14)) for _ in range(30)]
    rows = []
    for doc_id in range(60):
        own = [list(rng.choice(lines)) for _ in range(3)]
        for line in own:
            line[rng.randrange(len(line))] = rng.choice("xyzabc")
        rows.append((doc_id, "\n".join(map(" ".join, own)), "clash"))
    seen, expected = [], {}
    for doc_id, text, _ in rows:
        left = []
        for line in text.split("\n"):
            words = set(line.split())
            if not any(len(words & w) >= 0.8 * len(words | w) for w in seen):
                left.append(line)
            seen.append(words)
        expected[doc_id] = "\n".join(left)
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lost_ string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == expected


def test_repeated_lines_go_and_clean_ones_stay(docs):
    kept = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(kept) == 25 and kept[20]["text"] == "" and kept[21]["text"] == "" and kept[22]["text"] is None
    assert all(kept[i]["text"] == texts[i] for i in (*range(20), 23, 24))


def test_repeated_short_lines_go(spark):
    # Made-up menu lines, a long line of few words, and a sentence without spaces.
    short = ["Home", "About us now", "ha " * 30 + "ho", "今日はとても良い天気です。"]
    rows = [(i, "\n".join([f"page{i} a b", *short, "", "other words here"[:5 + 6 * i]])) for i in range(2)]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {0: rows[0][1], 1: "page1 a b\n\nother words"}


def test_line_removal_takes_odd_tables(spark):
    line = "one two three four five six"
    rows = [(None, line, 1), (1, line, None), (2, "\n" + line + "\nshort", 99), (2, None, 5), (3, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    kept = {tuple(r) for r in line_dedup.remove_repeated_lines(table).collect()}
    assert kept == {(None, line, 1), (1, "", 0), (2, "\nshort", 6), (2, None, None), (3, "", None)}
    assert line_dedup.remove_repeated_lines(table.where("false")).count() == 0


def test_copies_with_a_changed_short_line_leave_no_scraps(spark):
    # Made-up texts: a copy with another date line, and a text that shares a line but has short ones of its own.
    lines = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(5)]
    rows = [(0, "\n".join(["May 1", *lines])), (1, "\n".join(["May 2", *lines])), (2, "\n".join([lines[0], *(f"item {i} costs {i}" for i in range(9))]))]
    kept = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {0: rows[0][1], 2: rows[2][1].partition("\n")[2]}


def test_near_duplicates_share_a_class(docs):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(rows) == 25 and rows[20]["copy_of"] == 0 and rows[21]["class_id"] == 1 and rows[1]["n_links"] == 1
    assert all(rows[i]["class_id"] == i for i in (*range(20), 22, 23, 24))


def test_near_duplicates_equal_a_comparison_of_all_documents(spark):
    rng = random.Random(11)
    rows = []
    for i in range(90):
        words = list(rows[rng.randrange(len(rows))][1].split()) if i % 3 else [f"w{rng.randrange(5000)}" for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(5000)}"
        rows.append((i, " ".join(words)))
    sets = {i: frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) for i, w in ((i, text.split()) for i, text in rows)}
    similar = {i: {sets[j] for j in sets if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min(label[j] for j in sets if sets[j] in similar[i]) for i in sets}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {i: (label[i], len(similar[i]) - 1) for i in sets}


def test_prefixes_are_shortened_until_the_target_recall(spark):
    # Each pair of documents shares all levels but the last of one trie, and nothing in the others.
    path = lambda top, last: (top << 16) + last
    far = [(2 * i + k, [path(9 * i + 1, k), *(path(9 * i + 2 + k, t) for t in range(3))]) for i in range(50) for k in (0, 1)]
    pairs = near_duplicates.meeting_pairs(spark.createDataFrame(far, "doc_id long, paths array<long>"), 0.8, 0.9999)
    assert {tuple(r) for r in pairs.collect()} == {(2 * i + 1, 2 * i) for i in range(50)}
    assert near_duplicates.pairs_not_met(0, 9) < 0.1 < near_duplicates.pairs_not_met(9, 9)
    assert near_duplicates.least_depth(0.8, 0.9999) < near_duplicates.DEPTH == near_duplicates.least_depth(1.0, 0.9999)


def test_learned_cutoffs_drop_documents_of_their_language_alone(spark):
    # Made-up texts: English ones with many symbols are labelled bad; other languages have too few labels for rules.
    rows = [(i, " ".join(f"word{k}{'#' if i < 100 else ''}" for k in range(60)), "en") for i in range(2100)]
    rows += [(3000, rows[0][1], "fr"), (3001, rows[0][1], None), (3002, None, "en"), (None, rows[200][1], "en"), (200, "short", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("rejected", F.lit("x"))
    labels = spark.range(2100).selectExpr("id as doc_id", "int(id >= 100) as quality")
    kept = quality_rules.keep_good_documents(table, labels)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(100, 2100), 3000, 3001, None} - {200}
    assert quality_rules.keep_good_documents(table.where("false"), labels).count() == 0


def test_quality_rules_without_labels_use_the_base_rules(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_rules.judge_documents(docs, labels).where("kept").collect()}
    assert kept == set(range(22))


def test_cutoffs_of_one_rule_share_its_error_level(spark):
    counted = spark.range(1700).selectExpr(
        "id as doc_id", "'en' as lang", "100L as n_words", "500L as word_chars", "if(id < 100, 90L, 0L) as n_symbols", "0L as n_exclamations",
        "0L as n_capitals", "0L as n_dup_lines", "9L as n_lines", "0L as n_repeat_words")
    cutoffs = quality_rules.rule_cutoffs(counted, counted.selectExpr("doc_id", "int(doc_id >= 100) as quality")).collect()
    assert [list(r["cutoffs"]) for r in cutoffs] == [["symbols"]]


def test_every_language_is_learned(spark):
    rows = [(i, f"{i % 230:03d} " * 9, f"l{i % 230:03d}") for i in range(460)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == sorted({r[2] for r in rows})


def test_rules_find_regular_personal_data():
    # Made-up contact data.
    text = "ask ann@mail.example.com or +1 (555) 010-0199, host 10.0.0.1, card 4111 1111 1111 1111"
    assert [personal_data.KINDS[k] for _, k, _ in personal_data.rule_spans(text)] == ["email", "phone", "ip", "card"]


def test_lexicon_sees_through_disguise_and_respects_exceptions():
    finder = toxicity.automaton(((" idiot", 9.0),))
    # Made-up insults, one with digits for letters.
    assert toxicity.score_text(finder, frozenset(), "you 1D10T")[0] > 0.5
    assert toxicity.score_text(finder, frozenset({"the idiot"}), "read The Idiot")[1] == 0
    assert toxicity.score_text(finder, frozenset(), None)[0] < 0.5


def test_only_near_copies_are_thinned_before_terms_are_learned(spark):
    # Made-up words; rows from 400 on repeat an earlier text with one word more.
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(400)]
    rows = [(i, t, i % 2) for i, t in enumerate(texts)] + [(400 + i, f"{t} more", 1) for i, t in enumerate(texts[:20])]
    kept = toxicity.unlike_texts(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(400))


def test_toxicity_job_learns_from_tables_and_scores_every_document(spark, scratch):
    # Made-up words; "grobnik" stands for an insult.
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) + (" grobnik" if i % 4 == 0 else "") for i in range(400)]
    rows = [*enumerate(texts), (400, None), (401, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r["doc_id"]: r["predicted"] for r in jobs.score_toxicity(spark, scratch).collect()}
    assert found == {i: int(i < 400 and i % 4 == 0) for i in range(402)}


def test_vector_search_ranks_by_cosine_and_skips_unusable_rows(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    rows += [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, rows[0][1])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3, 4, 5]
    assert min(found, key=lambda r: r["rank"])["vec_id"] == 63
