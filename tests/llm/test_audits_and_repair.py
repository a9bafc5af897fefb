"""Conversation repair, source divergence and personal data against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np

from fondspark.llm.boosting import boost, calibrate
from fondspark.llm.chatrepair import WINDOW, cheapest_edits, conversation_digests, repair_conversations
from fondspark.llm.divergence import shares, source_divergence
from fondspark.llm.personal import find_personal_data, proposals, strict_spans

TURN = "conv_id long, turn long, role string, text string, place string, fault string"


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits by a search over costs and letters."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("gone" if not end or (role, text) in seen else "cut" if end not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters, list(out)
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = "assistant" if allowed == "a" else "user"
        heapq.heappush(queue, (cost + 2, letters + "I", at, new[0], (*out, (new, ""))))
        if at < len(turns):
            role, text = turns[at]
            extra = faults[at] == "cut"
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, last, out))
            if faults[at] != "gone":
                heapq.heappush(queue, (cost + 2 + extra, letters + "R", at + 1, new[0], (*out, (new, text))))
                if role[:1] and role[:1] in allowed:
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, role[0], (*out, (role, text))))
    raise AssertionError("every conversation can be repaired")


def test_repairs_equal_a_plain_search(spark):
    dice = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "and then", " ", "Why? ", "é."]
    conversations = {i: [(dice.choice(roles), dice.choice(texts) + str(dice.choice(["", "", t]))) for t in range(dice.randint(1, 9))] for i in range(120)}
    conversations[1000] = [(dice.choice(roles), f"{dice.random()}" + dice.choice(".!,")) for _ in range(5 * WINDOW)]
    rows = [(conv, turn, role, text, "x", "y") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, TURN))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    found = {r.conv_id: r for r in report.collect()}
    assert len(found) == len(conversations)
    for conv, turns in conversations.items():
        cost, letters, out = plain_repair(turns)
        assert (found[conv].cost, found[conv].audit) == (cost, letters)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if out else None)


def test_faults_gaps_and_nulls_of_conversations(spark):
    rows = [
        (None, None, None, None, "", ""), (None, 3, "user", "Hi.", "", ""), (None, 3, "user", "Hi.", "", ""),
        (7, 1, "user", "Hi", "", ""), (7, 5, "user", "Hi.", "", ""), (8, None, "assistant", "So.", "", ""),
    ]
    report, repaired = repair_conversations(spark.createDataFrame(rows, TURN))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # Gaps, blank, duplicate, truncated, illegal neighbours, cost and edits.
    assert found == {None: (0, 1, 1, 0, 2, 8, "DKDI"), 7: (3, 0, 0, 1, 1, 3, "KR"), 8: (0, 0, 0, 0, 0, 2, "IK")}
    empty = spark.createDataFrame([], TURN)
    assert [df.count() for df in repair_conversations(empty)] == [0, 0]
    assert {r.role for r in repaired.collect()} <= {"user", "assistant"}


def test_long_conversations_are_repaired_in_windows():
    codes = "".join(random.Random(3).choice("adgbeh") for _ in range(20_000))
    cost, letters, outcome = cheapest_edits(codes)
    assert len(outcome) == len(codes) and len(letters.replace("I", "")) == len(codes) and 0 < cost < 3 * len(codes)


def plain_divergence(documents):
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    rows = set()
    for lang, source in counts:
        kept = [t for t, n in spread[lang].items() if n >= 10]
        others = [s for k, s in counts if k == lang]

        def share(term, names):
            uses, total = sum(counts[lang, s][term] for s in names), sum(counts[lang, s][t] for s in names for t in kept)
            return 1 + 10**9 * (uses + 2) // (total + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        pairs = [(sum(gap(share(t, [source]), share(t, [o])) for t in kept), o) for o in others if o != source]
        terms = [(gap(share(t, [source]), share(t, others)), t) for t in kept if counts[lang, source][t] and share(t, [source]) > share(t, others)]
        for part, found in ("pair", pairs), ("term", sorted(terms, key=lambda r: (-r[0], r[1].encode()))[:10]):
            found = sorted(found, key=lambda r: (-r[0], r[1].encode()))
            rows |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def test_divergence_equals_a_plain_count(spark):
    dice = random.Random(9)
    words = ["the", "The", "of", "a", "été", "ÉTÉ", "x1y", "rare", "dog's"]
    documents = [(" ".join(dice.choices(words, k=dice.randint(0, 12))), dice.choice(["en", "fr", None]), dice.choice("abc")) for _ in range(90)]
    documents += [(None, "en", None), ("", "de", "a"), ("only here", "de", "b"), ("12 34", "xx", "a")] + [("dup dup", "en", "a")] * 12
    df = spark.createDataFrame([(*d, 1, "z") for d in documents], "text string, lang string, source string, n int, term string")
    found = [tuple(r) for r in source_divergence(df).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(documents)
    assert source_divergence(df.limit(0)).count() == 0


def test_shares_stay_exact_for_huge_counts():
    uses, total, kept = 7 * 10**14, 8 * 10**14 + 1, 10**6 + 3
    assert shares(np.array([uses, 0]), total, kept).tolist() == [1 + 10**9 * (u + 2) // (total + 2 * kept) for u in (uses, 0)]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in match[0] if d.isdigit()]
            double = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            right = {
                "email": True, "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(double)) % 10 == 0, "phone": 10 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((match.start(), place, match.end()))
    return sorted(found)


def test_strict_patterns_equal_plain_ones():
    dice = random.Random(4)
    for _ in range(20_000):
        text = "".join(dice.choices(["a", "b@", "@", ".", "-", "1", "22", "255", "+", " ", "(", "é", "_", "4111111111111111"], k=dice.randint(0, 18)))
        assert strict_spans(text)[0] == plain_spans(text), text
    assert strict_spans("a" * 300_000 + "1" * 300_000 + "@")[0] == []


def test_numbers_that_run_into_each_other_are_found(spark):
    # Invented telephone, card and network numbers.
    dice = random.Random(8)
    phones = [f"+1 ({dice.randint(100, 999)}) 555-{dice.randint(1000, 9999)}" for _ in range(150)]
    cards = [next(c for c in (str(4 * 10**15 + dice.randint(0, 10**14) * 10 + d) for d in range(10**9)) if plain_spans(c)) for _ in range(150)]
    rows = [(i, f"call {phone} or pay {card} from 10.0.{i}.7, order {dice.randint(10**15, 10**16)}") for i, (phone, card) in enumerate(zip(phones, cards))]
    rows += [(900, f"so {phones[0]} {cards[0]} end"), (901, None), (902, ""), (902, "")]
    found = find_personal_data(spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, spans string, base int")).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        strict = [(s.start, s.kind, s.end) for s in row.base]
        assert strict == [(a, list(PLAIN)[k], b) for a, k, b in plain_spans(texts[row.doc_id] or "")]
        more = [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans if (s.start, s.kind, s.end) not in strict]
        assert more == ([("phone", phones[0]), ("card", cards[0])] if row.doc_id == 900 else [])


def test_nothing_to_learn_leaves_the_strict_finds(spark):
    df = spark.createDataFrame([(1, "a@b.org"), (2, None)], "doc_id long, text string")
    assert [(r.doc_id, len(r.base), r.base == r.spans) for r in find_personal_data(df).collect()] == [(1, 1, True), (2, 0, True)]
    assert find_personal_data(df.limit(0)).count() == 0


def test_proposals_cover_hidden_addresses():
    text = "write to jo.doe (at) example (dot) org now"  # an invented address
    assert (9, 0, 38) in set(proposals(text))


def test_trees_learn_and_are_calibrated():
    dice = np.random.default_rng(1)
    rows = dice.random((4000, 5))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    labels = np.where(dice.random(4000) < 0.1, 1 - labels, labels)
    model = boost(rows[:2000], labels[:2000])
    calibrate(model, rows[2000:3000], labels[2000:3000])
    chance = model.probabilities(rows[3000:])
    assert ((chance > 0.5) == labels[3000:]).mean() > 0.85
    sure = chance > 0.8
    assert abs(chance[sure].mean() - labels[3000:][sure].mean()) < 0.06
