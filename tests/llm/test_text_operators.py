"""Text operators against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fondspark.llm import neardup, ngrams
from fondspark.llm.bpe import BytesToText, WordBpe, encode_documents
from fondspark.llm.language import identify_languages
from fondspark.llm.mixing import mix_sources
from fondspark.llm.neardup import near_duplicates, parity_sketches
from fondspark.llm.ngrams import score_documents
from fondspark.llm.remember import remembered
from fondspark.llm.repeats import remove_repeats
from fondspark.llm.sharding import shard_by_tree
from fondspark.llm.staging import staged
from fondspark.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class_id long, copies string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n, words="stone river winter garden paper silver morning letter harbour music".split()):
    r = random.Random(seed)
    sentences = [" ".join(r.choice(words) + str(r.randrange(50)) for _ in range(8)).capitalize() + "." for _ in range(n // 8)]
    return " ".join(sentences)


def frame(spark, texts, ids=None):
    """Documents with columns whose names clash with those the operators make."""
    ids = ids or range(len(texts))
    rows = [(i, t, "en" if i % 2 else "fr", f"s{i % 3}" if i % 5 else None, 0, 7, "x") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """A null, empty, blank and very long text, ties, and a row given twice."""
    return frame(spark, [None, "", " \n ", "word", prose(1, 400), prose(1, 400), prose(2, 60_000), prose(3, 80), prose(3, 80)],
                 [0, 1, 2, 3, 4, 5, 6, 7, 7])


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(4, 1), (7, 0), (7, None)], "doc_id long, toxic int")
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    jobs = {
        "toxicity": lambda d: score_toxicity(d, labels, F.lit(True)),
        "mixing": mix_sources,
        "sharding": lambda d: shard_by_tree(d, {"bytes": F.octet_length("text")}, 5),
        "languages": lambda d: identify_languages(d, F.lit(True), pieces),
        "scores": lambda d: score_documents(d, F.lit(False)),
        "bpe": lambda d: encode_documents(d, VOCABULARY),
        "repeats": remove_repeats,
    }
    for name, job in jobs.items():
        assert job(odd).count() == 9, name
        assert job(odd.limit(0)).count() == 0, name
    assert near_duplicates(odd).count() == 8
    assert near_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    r, texts = random.Random(5), [prose(i, 160) for i in range(8)]
    for i in range(40):
        words = texts[r.randrange(len(texts))].split()
        for _ in range(r.randrange(6)):
            words[r.randrange(len(words))] = f"new{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((expected[a], expected[b]))[::-1]
                expected = [new if x == old else x for x in expected]
    found = {x.doc_id: x.class_id for x in near_duplicates(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_repeated_passage_goes_and_offsets_point_at_it(spark):
    passage = prose(9, 64)
    texts = [f"{prose(10, 80)} {passage}", f"Other words {passage} and more.", "Short. Short.", prose(11, 80)]
    rows = {x.doc_id: x for x in remove_repeats(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[3].text == texts[3]
    (span,) = rows[1].removed
    assert texts[1].encode()[span.start : span.end].decode() == passage
    assert rows[1].text == "Other words  and more."


def test_encoding_equals_the_tokenizers_library(spark):
    r, own = random.Random(2), Tokenizer.from_file(VOCABULARY)
    # Made-up characters that normalisation and splitting treat in special ways.
    letters = "aabcin'sdΣσÉé \x1c\x85\n12½٣İ日<|endoftext|>_-&🙂ß"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(300)]
    texts += ["x<|endoftext|>y", "".join(r.choice("ain") for _ in range(3000)), None]
    rows = {x.doc_id: x for x in encode_documents(frame(spark, texts), VOCABULARY, with_ids=True).collect()}
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = own.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_tokens_turn_back_into_text():
    with open(VOCABULARY, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    ids = [int(i) for part in bpe.encoded("Grüße 日本 🙂") for word in part for i in word.split()]
    assert bpe.text(ids) == "grüße 日本 🙂 "
    assert BytesToText("").feed("Ã") == ""


def test_mix_meets_targets(spark):
    docs = frame(spark, [prose(i, 8 * (1 + i % 20)) for i in range(600)])
    rows = mix_sources(docs).collect()
    assert all(x.taken <= 2 * x.size for x in rows)
    by_target = {}
    for x in rows:
        by_target.setdefault((x.source_size, x.target), []).append(x.taken)
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * sum(x.size for x in rows))
    assert all(sum(taken) == pytest.approx(target, abs=160) for (_, target), taken in by_target.items())
    assert sorted(rows) == sorted(mix_sources(docs).collect())


def test_shards_are_even_and_gapless(spark):
    texts = [prose(i, 40 + 8 * (i % 30)) for i in range(400)] + [prose(1, 80)] * 20
    shards = {}
    for x in shard_by_tree(frame(spark, texts), {"bytes": F.octet_length("text"), "one": F.lit(1)}, 7).collect():
        shards.setdefault(x.shard, []).append(x)
    sizes = [sum(x["size"] for x in rows) for rows in shards.values()]
    assert len(sizes) == 7 and max(sizes) < 1.15 * min(sizes)
    assert all(sorted(x.slot for x in rows) == list(range(len(rows))) for rows in shards.values())


def test_languages_and_toxic_texts_are_told_apart(spark):
    english, french = "the and of with that which there".split(), "les des une dans pour avec cette".split()
    texts = [prose(i, 40, english if i % 2 else french) for i in range(300)]
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify_languages(frame(spark, texts), F.col("doc_id") < 200, pieces).where("doc_id >= 200").collect()
    assert all(x.lang_pred == ("en" if x.doc_id % 2 else "fr") for x in found)

    texts = [prose(i, 80) + (" You idiot, what trash." if i % 4 == 0 else "") for i in range(400)]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = score_toxicity(frame(spark, texts), labels, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert all((x.score >= 0.7) == (x.doc_id % 4 == 0) for x in scores)


def test_base_scores_follow_their_formula(spark):
    texts = [prose(i, 40) for i in range(60)] + [None]
    tokens = [re.findall(r"\S+", (t or "").lower()) + ["<end>"] for t in texts]
    training = [w for i, t in enumerate(tokens) if i % 7 != 2 for w in t]
    total, distinct = len(training), len(set(training))
    for x in score_documents(frame(spark, texts), F.col("doc_id") % 7 == 2).collect():
        logs = [math.log10((training.count(w) + 1) / (total + distinct + 1)) for w in tokens[x.doc_id]]
        assert x.base_score == pytest.approx(sum(logs))
        assert x.train_tokens == total and x.n_tokens == len(tokens[x.doc_id])
        assert x.n_known == sum(w in training for w in tokens[x.doc_id])


def test_near_duplicates_of_odd_and_empty_tables(spark, odd):
    found = {r.doc_id: r.class_id for r in near_duplicates(odd).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert near_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_with_other_repetition(spark):
    texts = [t for i in range(30) for t in (prose(i, 160), " ".join([prose(i, 160)] * 4))]
    found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert [found[i] for i in range(60)] == [i - i % 2 for i in range(60)]


def test_near_copies_are_found_among_many_versions_of_one_letter(spark):
    letter, texts = prose(1, 160).split(), []
    for i in range(600):
        own = letter[:40] + [f"own{i}x{k}" for k in range(14)] + letter[54:]
        texts.append(" ".join(own))
        if i % 4 == 0:
            texts.append(" ".join(own[:100] + [f"copy{i}x{k}" for k in range(12)] + own[112:]))
    expected = [max(j for j in range(i + 1) if "own" in texts[j] and "copy" not in texts[j]) for i in range(len(texts))]
    found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_languages_of_texts_without_spaces(spark):
    english, french = "the and of with that which there".split(), "les des une dans pour avec cette".split()
    # Made-up texts of one run each, whose first 80 bytes are all alike.
    texts = ["0" * 80 + prose(i, 40, english if i % 2 else french).replace(" ", "\u00a0") for i in range(300)]
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify_languages(frame(spark, texts), F.col("doc_id") < 200, pieces).where("doc_id >= 200").collect()
    assert all(x.lang_pred == ("en" if x.doc_id % 2 else "fr") for x in found)


def test_repeats_with_clashing_columns(spark):
    passage = prose(9, 64)
    rows = [(1, passage, 5, 6, "r", "q"), (2, f"Own words. {passage}", 5, 6, "r", "q")]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_hash int, _id int, removed string, _repeated string")
    found = {r.doc_id: r for r in remove_repeats(df).collect()}
    assert df.drop("removed", "_repeated").columns + ["removed"] == list(found[1].asDict())
    assert (found[1].text, found[2].text, found[2].text_hash, len(found[2].removed)) == (passage, "Own words. ", 5, 1)


def test_parity_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size, changed in [(1, 1), (40, 3), (300, 60), (3000, 900)]:
        one = rng.integers(0, 1 << 62, size, dtype=np.uint64)
        other = np.concatenate([one[changed:], rng.integers(0, 1 << 62, changed // 2, dtype=np.uint64)])
        rows = np.repeat([0, 1, 2], [len(one), len(other), len(one)])
        a, b, same = parity_sketches(rows, np.concatenate([one, other, one[::-1]]), 3)
        flipped = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert 0 < flipped <= len(set(one.tolist()) ^ set(other.tolist()))
        assert (a == same).all()


def test_words_that_never_stood_together_stay(spark):
    names = [f"Name{i}" for i in range(40)]
    lists = [f"{name} {prose(100 + i, 12)}" for i, name in enumerate(names)]
    found = {r.doc_id: r for r in remove_repeats(frame(spark, [*lists, " ".join(names)])).collect()}
    assert found[40].text == " ".join(names) and not found[40].removed


def test_repeats_without_capitals_and_stops_go(spark):
    rng = random.Random(3)

    def plain(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    passages = [plain(120) for _ in range(20)]
    texts = [f"{plain(30)} {p} {plain(30)}" for p in passages * 2]
    found = {r.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    for i, passage in enumerate(passages):
        assert found[i].text == texts[i]
        (span,) = found[20 + i].removed
        gone = texts[20 + i].encode()[span.start : span.end].decode()
        assert gone in passage and len(gone.split()) >= 30


def test_bands_are_dealt_without_sketches(spark, monkeypatch, capsys):
    plans = []

    def explained(df, name):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return staged(df, name)

    monkeypatch.setattr(neardup, "staged", explained)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        letters = [" ".join(f"word{i}" for i in range(n, n + 40)) for n in (0, 1, 500)]
        found = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, letters)).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(set(found.values())) == 2
    # Every document has many bands, so whatever is moved along with them is moved as often.
    moved = [x for plan in plans if "Generate" in plan for x in re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    assert any("band#" in columns for columns in moved)
    assert not any("band#" in columns and "bits0#" in columns for columns in moved)


def test_scores_follow_all_ngrams_however_rare(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "GROUP_BYTES", 40_000)  # several groups of texts, so that their counts have to meet
    common = "the letter of the keeper of the house " * 40
    texts = [common + prose(i % 40, 160) for i in range(160)] + [None, "", "one", "one two"]
    tokens = [re.findall(r"\S+", (t or "").lower()) + ["<end>"] for t in texts]
    counts = Counter(tuple(t[i : i + n]) for k, t in enumerate(tokens) if k % 7 != 2 for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(c for ngram, c in counts.items() if len(ngram) == 1)
    distinct = sum(len(ngram) == 1 for ngram in counts)

    def chance(*words):
        if len(words) == 1:
            return (counts[words] + 1) / (total + distinct + 1)
        return (counts[words] + ngrams.PRIOR * chance(*words[1:])) / (counts[words[:-1]] + ngrams.PRIOR)

    rows = score_documents(frame(spark, texts), F.col("doc_id") % 7 == 2).collect()
    assert len(rows) == len(texts)
    for x in rows:
        t = tokens[x.doc_id]
        assert x.score == pytest.approx(sum(math.log10(chance(*t[max(0, i - 2) : i + 1])) for i in range(len(t))))
        assert x.train_tokens == total


def test_a_worker_keeps_one_thing_between_tasks():
    class Words(dict):
        """Something that can be referred to weakly."""

    first = weakref.ref(remembered("languages", Words))
    assert remembered("languages", Words) is first()
    second = weakref.ref(remembered("encoder", Words))
    assert first() is None and second() is not None
    assert not list(neardup._bands(iter([])))  # needs the memory for itself
    assert second() is None


def test_texts_without_an_id_are_scored_but_not_learned_from(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one two three"), (2, "four")], "doc_id long, text string")
    rows = {x.doc_id: x for x in score_documents(docs, F.col("doc_id") == 2).collect()}
    assert [(rows[i].held_out, rows[i].n_tokens, rows[i].n_known) for i in (1, None, 2)] == [(False, 3, 3), (None, 4, 3), (True, 2, 1)]
    assert all(x.train_tokens == 3 for x in rows.values())
