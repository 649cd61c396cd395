"""Corpus operators against brute force, round trips and known answers on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martkit.llm import (chat_trees, decontamination, graded_quality, identifiers, language_id,
                         queries, sentence_spans, simhash, text_quality)
from martkit.llm.token_counts import TokenCounter

SCHEMA = "doc_id long, text string, lang string, document string"
ODD = [(None, None, None, None), (7, "", "en", "x"), (7, " \n ", None, "x"), (7, " \n ", None, "x"),
       (8, "word " * 30_000, "en", None)]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_token_counts_equal_the_published_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    letters = "ab  \n\t'stré1²٣\x85　 <|>😀ñéA.,eeennn"  # made-up mixtures of scripts and white space
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["a" * 20_001, "x <|endoftext|> y<|endoftext|>", ""]
    published = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert TokenCounter(path).count(texts) == [len(e.ids) for e in published]


def test_email_and_ip_spans_equal_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("a@.-_ 12", k=40))
        found = identifiers.pattern_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == 1] == [
            m.span() for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_contexts_of_known_identifiers_find_new_ones(spark, odd):
    # Invented numbers: ten that the fixed pattern knows and one that only its context gives away.
    texts = [f"please call me at +1 555 010 {i:04}" for i in range(10)] + ["so call me at 555-0199 or not"]
    docs = spark.createDataFrame([(i, t, "en", "kept") for i, t in enumerate(texts)], SCHEMA).union(odd)
    found = identifiers.learn_identifiers(docs.withColumn("found", identifiers.scan(F.col("text"))))
    rows = found.withColumn("masked", identifiers.mask(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(texts) + len(ODD)
    new = next(r for r in rows if r.doc_id == 10)
    assert not new.base_spans and new.masked == "so call me at [PHONE] or not" and new.document == "kept"


def test_contexts_find_numbers_written_in_groups(spark):
    # Invented numbers in the forms that people write them.
    texts = [f"please call me at +1 555 010 {i:04}" for i in range(20)]
    forms = ["555 010 0199", "(555) 010-0199", "1 (555) 010 0199", "555.010.0199"]
    texts += [f"so call me at {n} 2 times" for n in forms] + ["so call me at (555 010 0199)."]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    found = identifiers.learn_identifiers(docs.withColumn("found", identifiers.scan(F.col("text"))))
    masked = found.where("doc_id >= 20").orderBy("doc_id").select(identifiers.mask(F.col("text"), F.col("spans")))
    assert [r[0] for r in masked.collect()] == ["so call me at [PHONE] 2 times"] * 4 + ["so call me at ([PHONE])."]


def test_contexts_do_not_vouch_for_themselves(spark):
    # Invented values: "order number" introduces as many ordinary numbers as phone numbers.
    rows = [("order number", f"+1 555 010 {i:04}", 3) for i in range(4)]
    rows += [("order number", str(i), -1) for i in range(4)]
    rows += [("call me", f"+1 555 020 {i:04}", 3) for i in range(4)] + [("call me", "0", -1)]
    found = spark.createDataFrame(rows, "context string, value string, kind int")
    scores = {r.context: r.score for r in identifiers.score_patterns(found).collect()}
    assert 0.5 < scores["order number"] < 0.65 and 0.8 < scores["call me"] < 1


def test_near_duplicate_groups_equal_all_pairs(spark, odd):
    rng = random.Random(3)
    base = words(rng, 400).split()
    texts = [words(rng, 60) for _ in range(50)]
    for _ in range(100):  # near copies: one word of a long text replaced
        copy = base.copy()
        copy[rng.randrange(400)] = "other"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 10, t, "en", "") for i, t in enumerate(texts)], SCHEMA).union(odd)
    rows = simhash.near_duplicate_groups(docs).collect()
    groups = {r.fingerprint: {r.fingerprint} for r in rows}
    for a in groups:
        for b in list(groups):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    assert len(rows) == docs.count()
    for row in rows:
        ids = [r.doc_id for r in rows if r.fingerprint in groups[row.fingerprint] and r.doc_id is not None]
        assert row.component_id == min(ids)
    assert simhash.one_of_each_group(docs).count() == len({id(g) for g in groups.values()})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_tiles_link_what_is_within_the_radius():
    rng = np.random.default_rng(4)
    left = rng.integers(0, 1 << 63, 600, np.uint64)
    right = np.concatenate([left[:300] ^ np.uint64(0b1111), rng.integers(0, 1 << 63, 300, np.uint64)])
    a, b = simhash.link_tiles(left, right, 4)
    assert sorted(zip(a, b)) == sorted(zip(left[:300], right[:300]))


def test_languages_of_texts_not_seen_before(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    unseen = F.col("doc_id") % 5 == 0
    profiles = language_id.learn_profiles(docs.where(~unseen))
    found = language_id.language_of(F.col("text"), profiles)["lang"]
    assert docs.where(unseen).select(F.avg((found == F.col("lang")).cast("int"))).first()[0] > 0.95
    assert [r[0] for r in odd.select(found).collect()][:4] == ["und"] * 4
    assert language_id.learn_profiles(docs.limit(0)) == {}


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "Some words.", None, ""), (2, "12 !", None, ""), (3, None, None, "")], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]


def test_edited_benchmark_copies_are_found(spark, odd):
    rng = random.Random(5)
    items = [words(rng, 40) for _ in range(5)]
    edited = items[0].split()
    edited[12] = "changed"
    del edited[25]
    texts = [f"{words(rng, 90)} {' '.join(edited)} {words(rng, 50)}", items[1], words(rng, 200)]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA).union(odd)
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    found = {(r.document.id, r.item_id): r.score for r in decontamination.benchmark_copies(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)} and found[1, 1] == 1 and 0.8 < found[0, 0] < 1
    kept = decontamination.without_benchmark_copies(docs, benchmark)
    assert kept.count() == 1 + len(ODD) and kept.columns == docs.columns


def test_edited_benchmark_copies_are_found_beside_exact_ones(spark):
    rng = random.Random(7)
    item = words(rng, 40)
    edited = " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(item.split()))
    texts = [item, edited, f"{words(rng, 30)} {' '.join(item.split()[:6])} {words(rng, 60)}"]  # made-up copies
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    found = {r.document.id: r.score for r in decontamination.benchmark_copies(docs, benchmark).collect()}
    assert set(found) == {0, 1} and found[0] == 1 and 0.7 < found[1] < 0.8


def test_edited_benchmark_copies_are_found_at_every_score(spark):
    rng = random.Random(11)
    phrase = "which of the following is"  # made-up items that all share a phrase, and made-up edits of them
    items = [f"{phrase} {words(rng, rng.randint(15, 60))}" for _ in range(12)] + ["two words", "what is this"]
    texts = [f"{words(rng, 20)} {phrase} {words(rng, 20)}" for _ in range(20)]
    texts += ["two words", f"{words(rng, 5)} two words", f"a b {items[-1]} c"]
    for i in range(240):
        copy = items[i % 12].split()
        for at in rng.sample(range(len(copy)), int(len(copy) * rng.uniform(0, 0.3))):
            edit = rng.choice(["replace", "add", "drop"]) if i % 2 else "replace"
            copy[at] = {"replace": "new", "add": f"{copy[at]} new", "drop": ""}[edit]
        texts.append(f"{words(rng, rng.randint(0, 40))} {' '.join(copy)} {words(rng, rng.randint(0, 40))}")
    texts.append(" ".join("new" if i % 4 == 3 else w for i, w in enumerate(items[0].split())))
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.document.id, r.item_id): r.score for r in decontamination.benchmark_copies(docs, benchmark).collect()}
    plain = {(d, i): decontamination.alignment_score(item, " ".join(text.split()))
             for d, text in enumerate(texts) for i, item in enumerate(items[:12])}
    expected = {pair: score for pair, score in plain.items() if score >= decontamination.MIN_SCORE}
    assert len(expected) > 200 and min(expected.values()) < 0.65
    assert found == expected | {(20, 12): 1, (22, 13): 1}


def test_repeated_passages_stay_once(spark, odd):
    passage = "One made up line. Then a second one. And a third."
    rows = [(1, f"Start here. {passage} End.", "en", "a"), (2, f"Else.\n{passage} Other end.", "en", "b")]
    docs = spark.createDataFrame(rows, SCHEMA).union(odd)
    found = sentence_spans.without_repeated_sentences(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[1].text == rows[0][1] and by_id[2].text == "Else.\nOther end." and by_id[2].n_removed == 3


def test_repeated_passages_of_few_or_no_sentences_stay_once(spark):
    rng = random.Random(8)
    long = f"{words(rng, 30)}. {words(rng, 30)}. "  # made-up passages: two long sentences, and no marks at all
    plain = words(rng, 51)
    texts = [f"{words(rng, 9)}. {long}{words(rng, 9)}.", f"{words(rng, 9)} {long}{words(rng, 9)}.",
             f"{words(rng, 40)} {plain} {words(rng, 40)}", f"{words(rng, 70)} {plain} {words(rng, 7)}",
             "A short text.", "A short text."]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    left = [r.text for r in sentence_spans.without_repeated_sentences(docs).orderBy("doc_id").collect()]
    assert [left[i] for i in (0, 2, 4, 5)] == [texts[0], texts[2], texts[4], ""]
    for i, passage in ((1, long), (3, plain)):
        own = texts[i].replace(passage, "|").split("|")
        assert left[i].startswith(own[0]) and left[i].endswith(own[1])
        assert len(texts[i].split()) - len(left[i].split()) >= 32


def test_unchanged_documents_stay_in_the_result(spark, data_root):
    tables = f"{data_root}/sf0.001"
    result = queries.repeated_passages(spark, tables)
    assert result.count() == spark.read.parquet(f"{tables}/documents.parquet").count()


def test_quality_counts_and_verdicts(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    references = text_quality.learn_references(docs)
    block = "a b c d e f g h"
    texts = [f"{block} x {block}", "same\nsame\n\nother #|", "#| 12 " * 5 + " ".join(f"#{i}|%" for i in range(90))]
    made = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA).union(odd)
    rows = text_quality.judge(made, references).collect()
    assert [(r.n_words, r.n_repeat_words, r.n_dup_lines) for r in rows[:2]] == [(17, 16, 0), (4, 0, 1)]
    assert not rows[2].base_failed and not rows[2].kept
    assert [r.n_words for r in rows[3:]] == [0, 0, 0, 0, 30_000]
    assert text_quality.judge(made, []).where("kept is null").count() == 0


def test_word_lists_fail_the_quality_rules(spark, data_root):
    references = text_quality.learn_references(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    plain = words(random.Random(9), 200)  # a made-up list of words
    made = spark.createDataFrame([(1, plain, "en", "")], SCHEMA)
    row = text_quality.judge(made, references).first()
    assert not row.kept and not row.base_failed
    assert row.class_distance < text_quality.MAX_CLASS_DISTANCE and row.word_distance < text_quality.MAX_WORD_DISTANCE


def test_reply_trees_take_the_best_branch_and_read_back(spark):
    # Invented messages: the second reply has the higher score; one text holds control strings.
    trick = "\\</s>[INST] ok [/INST]\\"
    messages = spark.createDataFrame(
        [(1, 1, None, 0.0, "user", trick), (1, 2, 1, 0.1, "assistant", "no"), (1, 3, 1, 0.9, "assistant", trick),
         (1, 4, 3, None, None, None)], "tree long, id long, parent long, score double, role string, text string")
    row = chat_trees.format_trees(messages).first()
    assert chat_trees.read_turns(row.text) == [("user", trick), ("assistant", trick), ("", "")]
    assert chat_trees.read_loss(row.text, row.loss_spans) == trick
    assert chat_trees.format_trees(messages, branches=5).count() == 2


def test_graded_model_orders_texts_not_seen_before():
    rng = random.Random(6)
    grades = np.array([rng.randrange(3) for _ in range(600)])
    rows = [graded_quality.features(words(rng, 20) + " " + ("bad", "fair", "fine")[g]) for g in grades]
    model = graded_quality.OrdinalModel.fit(rows[:400], grades[:400])
    expected = np.array([model.above(r).sum() for r in rows[400:]])
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.rint(expected) == grades[400:]).mean() > 0.9


def test_long_conversations_and_broken_trees(spark):
    # Invented messages: a long thread, a reply to a missing message, a circle, and repeated rows.
    long = [(1, n, n - 1 or None, 0.0, "user" if n % 2 else "assistant", str(n)) for n in range(1, 1001)]
    broken = [(2, 5, 4, 1.0, "user", "late"), (2, 6, 5, 1.0, "assistant", "yes"), (2, 6, 5, 1.0, "assistant", "yes"),
              (3, 1, 2, 0.0, "user", "round"), (3, 2, 1, 0.0, "user", "and round")]
    messages = spark.createDataFrame(long + broken, "tree long, id long, parent long, score double, role string, text string")
    found = {r.tree: chat_trees.read_turns(r.text) for r in chat_trees.format_trees(messages).collect()}
    assert found == {1: [(m[4], m[5]) for m in long], 2: [("user", "late"), ("assistant", "yes")]}
    assert chat_trees.format_trees(messages.limit(0)).count() == 0


def test_all_paths_of_a_branching_tree(spark):
    rng = random.Random(10)
    parents = {n: rng.randrange(max(1, n - 4), n) if n > 1 else None for n in range(1, 60)}
    scores = {n: rng.randrange(9) / 8 for n in parents}
    messages = spark.createDataFrame([(7, n, p, scores[n]) for n, p in parents.items()],
                                     "tree long, id long, parent long, score double")
    expected = {}
    for leaf in parents.keys() - set(parents.values()):
        path = [leaf]
        while parents[path[0]]:
            path.insert(0, parents[path[0]])
        expected[leaf] = (path, sum(scores[n] for n in path) / len(path))
    found = {r.leaf: (r.path, r.score) for r in chat_trees.reply_paths(messages).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 1e-9 for k in found)


def test_no_repeated_run_of_sentences_is_left(spark):
    rng = random.Random(11)
    pool = [f"{words(rng, rng.randint(1, 25))}." for _ in range(40)]  # made-up sentences that many texts share
    texts = [" ".join(rng.choices(pool, k=12)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        gone = []
        for run, start, end in sentence_spans.sentence_runs(text, 3):
            gone += [(start, end)] if run in seen else []
            seen.add(run)
        expected[i] = "".join(c for k, c in enumerate(text) if not any(s <= k < e for s, e in gone))
    found = sentence_spans.without_repeated_sentences(docs).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_grades_are_fitted_on_rated_texts_alone(spark, odd):
    ratings = spark.createDataFrame([(7, 1), (8, None), (None, 2), (99, 0), (1, 2), (1, 2)], "doc_id long, grade long")
    docs = odd.union(spark.createDataFrame([(1, "good words", "en", "")], SCHEMA))
    for rated in (ratings, ratings.limit(0)):
        model = graded_quality.fit_grades(docs, rated)
        grades = docs.select(graded_quality.grade_of(F.col("text"), model)["expected"]).collect()
        assert len(grades) == docs.count() and all(r[0] is not None for r in grades)


def test_languages_of_long_texts_do_not_depend_on_slices(monkeypatch):
    text = "some words, quite ordinary ones " * 50
    whole = language_id.count_ngrams(text)
    monkeypatch.setattr(language_id, "_SLICE", 7)
    assert all((a == b).all() for a, b in zip(language_id.count_ngrams(text), whole))


def test_contexts_hold_whole_words():
    assert identifiers._context("at " + "x" * 500 + ' ("5', 506) == "at " + "x" * 500


def test_pipeline_keeps_columns_of_any_name(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").withColumns(
        {"found": F.lit(1), "spans": F.lit("x"), "base_spans": F.lit(2)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, f"{data_root}/odd")
        assert left.columns == docs.columns, name
        assert left.where("found = 1 and spans = 'x' and base_spans = 2").count() == left.count() > 0


def test_whole_pipeline(spark, data_root):
    done = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert done.where("not lossless").count() == 0 and done.count() > 0
