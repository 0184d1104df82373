"""Learned labels and scores on held-out documents, exact personal data, and the pipeline's decisions."""

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from passline.llm import languages, mixing, pii, quality
from passline.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_marginals_match_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    wanted, total = np.zeros((7, 3)), 0
    for labels in itertools.product(range(3), repeat=7):
        weight = np.exp(sum(scores[i, y] + (0 if first[i] else transitions[labels[i - 1], y]) for i, y in enumerate(labels)))
        total += weight
        wanted[range(7), labels] += weight
    chain = languages.forward_backward(scores, first, transitions)
    assert np.allclose(chain.words, wanted / total)
    assert np.isclose(chain.changes.sum(), 5)


def test_long_chains_give_the_same_marginals_in_stretches(monkeypatch):
    rng = np.random.default_rng(1)
    scores, transitions, first = rng.normal(size=(900, 4)), rng.normal(size=(4, 4)), rng.random(900) < 0.01
    first[0] = True
    whole = languages.forward_backward(scores, first, transitions)
    monkeypatch.setattr(languages, "_STEP", 1000)
    other = languages.forward_backward(scores, first, transitions)
    assert np.allclose(whole.words, other.words) and np.allclose(whole.changes, other.changes)


def test_languages_of_held_out_documents_and_of_mixed_text(spark):
    docs = spark.read.parquet(f"{_tables()}/documents.parquet")
    found = languages.run_document_languages(spark, _tables()).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97
    model = languages.trained(docs, ~languages.held_out())
    text = {lang: " ".join(r.text for r in docs.where((F.col("lang") == lang) & languages.held_out()).limit(3).collect()).split()[:200]
            for lang in ("en", "de")}
    shares = languages.Labeller(model).shares([" ".join(text["en"][:150] + text["de"][:50])])[0]
    assert shares[-1] > 0.9
    assert abs(shares[model.languages.index("en")] - 0.75) < 0.1 and abs(shares[model.languages.index("de")] - 0.25) < 0.1


def test_texts_without_letters_or_without_a_model_have_no_language(spark):
    model = languages.LanguageModel.fitted(["the cat and the dog"] * 3 + ["der Hund und die Katze"] * 3, ["en"] * 3 + ["de"] * 3)
    assert languages.Labeller(model).labelled([None, "", "12 ... !!", "the dog", "x" * 100_000])[:3] == [("und", 0.0, 0.0)] * 3
    assert languages.Labeller(model).labelled(["the dog"])[0][0] == "en"
    assert languages.Labeller(languages.LanguageModel.fitted([], [])).labelled(["the dog", None]) == [("und", 0.0, 0.0)] * 2


def test_long_texts_and_rare_languages_are_learned(spark):
    # Made-up texts: all are long, and one language has one document in two thousand.
    words = {"en": "the cat and this dog with that house", "de": "der Hund und die Katze nicht ein Haus", "fr": "le chien et une maison avec les chats"}
    rare = [1, 7]
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id").isin(rare), "fr").when(F.col("id") % 2 == 0, "en").otherwise("de").alias("lang"))
    text = F.when(F.col("lang") == "fr", words["fr"]).when(F.col("lang") == "en", words["en"]).otherwise(words["de"])
    docs = rows.withColumn("text", F.repeat(F.concat(text, F.lit(" ")), 700))
    model = languages.trained(docs, F.lit(True))
    assert model.languages == ["de", "en", "fr"]
    labels = languages.Labeller(model).labelled([*words.values(), "zxqwv jjkpf wqzzx vvbnq"])
    assert [r[0] for r in labels[:3]] == list(words) and [r[2] >= 0.5 for r in labels] == [True] * 3 + [False]
    few = docs.where("doc_id < 20")
    assert corpus_pipeline.known_language(spark, few, "").count() == 20


def _spied(monkeypatch, model) -> list[np.ndarray]:
    """The sums that models of this class are made from."""
    seen, averaged = [], model.averaged
    monkeypatch.setattr(model, "averaged", lambda *args: seen.append(args[-1]) or averaged(*args))
    return seen


def test_languages_are_learned_from_every_word_of_every_document(spark, monkeypatch):
    # Made-up texts; one is far longer than the others.
    seen = _spied(monkeypatch, languages.LanguageModel)
    monkeypatch.setattr(languages, "TASK_BYTES", 20_000)
    text = F.when(F.col("id") % 2 == 0, "the cat and this dog 12").otherwise("der Hund und ein Haus")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 8, F.repeat(F.lit("the cat "), 100_000)).otherwise(text).alias("text"),
                                    F.when(F.col("id") % 2 == 0, "en").otherwise("de").alias("lang"))
    model = languages.trained(docs, F.lit(True))
    assert seen[0][languages.BUCKETS:, :2].tolist() == [[1500 * 5, 0], [0, 1499 * 5 + 200_000]]
    assert [r[0] for r in languages.Labeller(model).labelled(["the dog", "der Hund"])] == ["en", "de"]
    again = languages.trained(docs, F.lit(True))
    assert np.array_equal(model.features, again.features) and np.array_equal(model.transitions, again.transitions)


def test_features_of_words_depend_on_their_letters_only():
    words = ["Haus", "(haus)", "12", "x", "Éa", "hau", "\U0001F600", "'HAUS'!"]
    owner, found = languages.word_features(words)
    of = [sorted(found[owner == i]) for i in range(len(words))]
    assert of[0] == of[1] == of[7] and of[2] == of[6] == [] and len(of[0]) == 12 and len(of[3]) == 7 and of[5] != of[0]
    alone = [sorted(languages.word_features([w])[1]) for w in words]
    assert alone == of and not len(languages.word_features([])[0])


def test_quality_is_learned_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts: good ones and bad ones share no word.
    seen = _spied(monkeypatch, quality.QualityModel)
    monkeypatch.setattr(quality, "TASK_TEXTS", 2000)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 == 0, "buy now cheap").otherwise("a calm and clear text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 > 0).cast("int").alias("quality")).where("doc_id < 5000")
    model = quality.trained(docs, labels, F.lit(True))
    assert seen[0][-1, 0] == 5000
    scores = [quality.Scorer(model).score(t) for t in ("buy cheap", "a clear text")]
    assert scores[0] < 0.2 and scores[1] > 0.8
    assert np.array_equal(model.vectors, quality.trained(docs, labels, F.lit(True)).vectors)


@pytest.mark.parametrize("labelled,moves", [(3000, 1), (200, 3)])
def test_labelled_texts_are_moved_once_unless_few(spark, monkeypatch, labelled, moves):
    # Made-up texts. Labels aren't broadcast, as if there were too many.
    seen, summed = [], quality.summed
    monkeypatch.setattr(quality, "summed", lambda lessons, *args: seen.append(lessons) or summed(lessons, *args))
    monkeypatch.setattr(quality, "TASK_TEXTS", labelled // 2)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "buy now cheap").otherwise("a calm and clear text").alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(None, "no id"), (1, "a calm copy")], "doc_id long, text string"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where(f"doc_id < {labelled} and text not like '%copy'")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        model = quality.trained(docs, labels, F.lit(True))
        plan = seen[0]._jdf.queryExecution().executedPlan().toString()
        found = seen[0].groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange ") == moves
    assert sum(r["count"] for r in found) == labelled + 1 and len(found) == 2 and min(r["count"] for r in found) > labelled / 3
    assert quality.Scorer(model).score("buy cheap") < 0.3 and quality.Scorer(model).score("a clear text") > 0.7


def test_texts_meet_every_label_of_their_key(spark):
    texts = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d")], "id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (4, 0), (4, 0), (9, 1)], "id int, label int")
    found = mixing.met(texts, labels, "id", 1.5)
    assert found.columns == ["id", "text", "label"]
    assert sorted(map(str, found.collect())) == sorted(map(str, texts.join(labels, "id").collect()))


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{_tables()}/labels.parquet")
    found = quality.run_document_quality(spark, _tables())
    assert found.count() == spark.read.parquet(f"{_tables()}/documents.parquet").count()
    right = found.where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert len(right) == 2 and min(r.right for r in right) > 0.9


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 20_000), (4, "\n"), (None, "x")], "doc_id long, text string")
    model = quality.trained(docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert {r[0] for r in docs.select(quality.quality(F.col("text"), model, spark)).collect()} == {0.5}


# Made-up personal data and near misses
TEXTS = [
    "Mail ann.b+c@mail.example.com, or x@y. Call +1 (234) 555-0199 now.", "10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004", None, "",
    "Card 4539 1488 0343 6467, not 4539 1488 0343 6468; 4539-1488-0343-6467.", "é😀 a@b.c_x@e.f a@b.c.d@e.f", "+49 30 1234567 +1 +12 34 ()().. 5",
    "a" * 60_000 + " " + "1" * 60_000, "a@b.c " * 500, "+" * 1000 + "1.2.3.4@5.6",
]


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    # The plain patterns read a long run again from each of its characters, so the longest text is left to the others.
    return sorted((m.start(), n, m.end()) for n, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))


def test_exact_spans_match_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in docs.select("doc_id", pii.personal_spans(F.col("text"), pii.SpanJudge()).alias("s")).select("doc_id", "s.*").collect()}
    for i, text in enumerate(TEXTS):
        wanted = [] if i == 7 else _plain(text or "")
        assert [tuple(s) for s in found[i].exact] == wanted and found[i].all == found[i].exact, text
    clean = docs.select("doc_id", pii.redacted(F.col("text"), pii.personal_spans(F.col("text"), pii.SpanJudge())["all"]).alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert clean[0] == "Mail [EMAIL], or x@y. Call [PHONE] now." and clean[2] is None and clean[3] == ""
    assert clean[4] == "Card [CARD], not 4539 1488 0343 6468; [CARD]."


def test_judge_learns_forms_and_adds_spans_that_touch_no_exact_one(spark):
    # Made-up numbers: phone numbers with a plus are exact, long plain numbers are not personal.
    rows = [(i, f"Call +1 ({200 + i % 700}) 555-{1000 + i} or see page {10_000_000 + i} then.") for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, "Call +1 (234) /555-0199 today")], "doc_id long, text string")
    judge = pii.trained(docs)
    assert judge.trees and pii.KINDS.index("phone") in judge.least
    found = docs.select("doc_id", pii.personal_spans(F.col("text"), judge).alias("s")).select("doc_id", "s.*").where("size(exact) < size(all)").collect()
    assert [(r.doc_id, [tuple(s) for s in r.all]) for r in found] == [(1000, [(5, 3, 23)])]
    assert pii.trained(docs.limit(0)) == pii.SpanJudge()


def test_judge_learns_from_every_document(spark):
    # Made-up texts: only a few among many thousands hold a phone number, or a number that is none.
    text = F.when(F.col("id") % 3000 == 7, F.concat(F.lit("Call +1 (234) 555-"), F.col("id") % 9000 + 1000, F.lit(" or see page 10000000 then."))).otherwise("Nothing here.")
    docs = spark.range(90_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    folder = f"{shared_dir(spark)}/passline"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    pii.trained(docs)
    new, = (n for n in set(os.listdir(folder)) - before if n.startswith("span-lesson"))
    found = spark.read.parquet(f"{folder}/{new}").where("kind = 3 and not rewritten and label = 1")
    assert found.agg(F.sum("n")).first()[0] == 30


def test_judge_finds_known_kinds_in_other_forms_but_no_plain_numbers(spark):
    # Made-up addresses and numbers: some are written in a form that no exact pattern finds.
    rows = [(i, f"Write to ann.{i}@mail{i % 9}.example.com. Call +1 ({200 + i % 700}) 555-{1000 + i} or see {4539148803436460 + 7 * i} and "
                f"{1700000000 + i} of 2024-03-14 09:00.") for i in range(600)]
    rows += [(i, f"Write to bob.{i} (at) example.org. Call 1 ({200 + i % 700}) 555-{1000 + i} today") for i in range(600, 900)]
    odd = ["Ask joe (at) mail.example.com.", "Ring (234) 555-0199 today", "It was 4539148803436468 then", "It was 1712345678 then", "Look (at) this"]
    docs = spark.createDataFrame([*rows, *((1000 + i, t) for i, t in enumerate(odd))], "doc_id long, text string")
    clean = docs.select("doc_id", pii.redacted(F.col("text"), pii.personal_spans(F.col("text"), pii.trained(docs))["all"]).alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert [clean[1000 + i] for i in range(5)] == ["Ask [EMAIL].", "Ring [PHONE] today", *odd[2:]]
    assert {clean[i] for i in range(600, 900)} == {"Write to [EMAIL]. Call [PHONE] today"}
    assert all(f"{1700000000 + i} of 2024-03-14 09:00." in clean[i] for i in range(600))


def test_pipeline_stages_keep_columns_and_decide(spark, scratch):
    docs = spark.read.parquet(f"{_tables()}/documents.parquet").where("doc_id < 400")
    extra = [(9001, None, "en", "s", None), (9002, "", "en", "s", 0), (9003, "123 456", None, None, 7), (None, "the thing and the other", "en", "s", 23)]
    docs = docs.unionByName(spark.createDataFrame(extra, SCHEMA)).withColumn("score", F.lit("clash"))
    docs = docs.unionByName(docs.where("doc_id = 0"))
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, columns = docs, docs.columns
        stage(spark, docs, _tables()).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        sizes.append(docs.count())
        assert name == "training_sequences" or docs.columns == columns
        if name == "known_language":
            assert docs.where("doc_id > 9000").count() == 0 and sizes[-1] == sizes[-2] - 3
        if name == "no_near_copies":
            assert docs.where("doc_id = 0").count() <= 1 and sizes[-1] < sizes[-2]
        if name == "no_personal_data":
            assert sizes[-1] == sizes[-2] and docs.where("text rlike '@mail[0-9]'").count() == 0
            assert before.where("text rlike '@mail[0-9]'").count() > 0 and docs.where("n_chars != length(text)").count() == 0
    assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), _tables()).count() == 0
