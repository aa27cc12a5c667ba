"""Text operators against brute force, on small texts made up for the tests."""

import hashlib
import random
import re

import pytest

from sylva.llm import near_duplicates, repeated_passages
from sylva.llm.common import read_columns
from sylva.llm.fingerprints import BASES, Powers, PrefixHashes, fingerprint, likeness
from sylva.llm.personal_data import SpanModel, find_personal_data, fit_span_model, redact, with_candidates

SCHEMA = "doc_id long, text string, sketch string"  # the last name clashes with a working column


def rows(texts):
    return [(i * 3, t, "own") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    near = []
    for text in base[:6]:
        for edits in (1, 3, 5, 9):
            changed = text.split(" ")
            for at in rng.sample(range(120), edits):
                changed[at] = "new"
            near.append(" ".join(changed))
    passage = base[7][50:350]
    odd = [None, "", "  \n", "one", "One", "a b c d", "A b c\td", "x" * 400, base[0], base[0].upper(), f"start {passage} end", f"{passage}{passage}"]
    return base + near + odd + [" ".join(rng.choices(words, k=4000))]


def similar(texts):
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i * 3, len(s), group[i] * 3) for i, s in enumerate(sets)}


def test_near_duplicates(spark, texts, monkeypatch):
    df = spark.createDataFrame(rows(texts), SCHEMA)
    assert {tuple(r) for r in near_duplicates.similarity_classes(df).collect()} == similar(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)  # buckets in several blocks
    assert {tuple(r) for r in near_duplicates.similarity_classes(df).collect()} == similar(texts)
    assert near_duplicates.similarity_classes(df.limit(0)).count() == 0


def without_repeats(texts):
    seen, found = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone.update(range(start, start + 100))
            seen.add(part)
        found[i * 3] = len(data), bytes(b for k, b in enumerate(data) if k not in gone)
    return found


def test_repeated_passages(spark, texts):
    df = spark.createDataFrame(rows(texts), SCHEMA)
    got = repeated_passages.remove_repeated_passages(df).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in got} == without_repeats(texts)
    assert all(r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"]) for r in got)
    assert repeated_passages.remove_repeated_passages(df.limit(0)).count() == 0


def test_fingerprints():
    powers = tuple(map(Powers, BASES))
    text = "".join(random.Random(1).choices("abcé😀", k=4000))
    prefixes = PrefixHashes(text + "-" + text, powers[0])
    assert prefixes.span(10, 900) == prefixes.span(4011, 4901) != prefixes.span(11, 901)
    prints = [fingerprint(t, powers) for t in (text, text[:2000] + "z" * 2000, text[:1000] + "!" + text[1000:], "other " * 600, "", None)]
    assert likeness(prints[0], prints[0]) == 1 and prints[4] == prints[5]
    assert 0.4 <= likeness(prints[0], prints[1]) <= 0.5
    assert likeness(prints[0], prints[2]) > 0.75
    assert likeness(prints[0], prints[3]) == likeness(prints[0], prints[4]) == 0
    assert likeness(prints[0], fingerprint("!" + text[1:-1] + "!", powers)) > 0.9
    assert likeness(prints[0], fingerprint(text[3000:] + text[:3000], powers)) > 0.9


def test_fingerprints_see_changes_anywhere(spark, sf001):
    powers = tuple(map(Powers, BASES))
    rng = random.Random(7)
    texts = [r["text"] for r in read_columns(spark, sf001, "documents", "text").where("length(text) between 300 and 9000").collect()]
    found, apart = [], []
    for text, other in zip(texts, texts[1:] + texts[:1], strict=True):
        words = text.split(" ")
        for at in rng.sample(range(len(words)), len(words) // 50):
            words[at] = "changed"
        sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in (text.split(" "), words, other.split(" "))]
        same, unlike = (len(sets[0] & s) / max(1, len(sets[0] | s)) for s in sets[1:])
        prints = [fingerprint(t, powers) for t in (text, " ".join(words), other)]
        if same >= 0.75:
            found.append(likeness(prints[0], prints[1]) >= 0.5)
        if unlike == 0:
            apart.append(likeness(prints[0], prints[2]))
    assert len(found) > 100 and sum(found) > 0.9 * len(found)
    assert len(apart) > 100 and sum(a < 0.1 for a in apart) > 0.98 * len(apart)


def test_personal_data(spark):
    # Invented addresses and numbers; 4111 1111 1111 1111 is a well-known test card.
    texts = ["é mail me: a.b@c.org_x@d.example", "ip 1.2.3.4.5 and 300.1.1.1", "card 4111 1111 1111 1111, not 4111111111111112", "+1 (017) 555-7713", None, "", "7 " * 9000]
    df = spark.createDataFrame(rows(texts), SCHEMA)
    found = find_personal_data(df, SpanModel(-1.0, {}))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert got == {0: [("email", 11, 20), ("email", 20, 32)], 3: [("ip", 3, 10)], 6: [("card", 5, 24)], 9: [("phone", 0, 17)], 12: [], 15: [], 18: []}
    clean = {r[0]: r[1] for r in found.select("doc_id", redact(found["text"], found["spans"])).collect()}
    assert clean[0] == "é mail me: <EMAIL><EMAIL>" and clean[6] == "card <CARD>, not 4111111111111112" and clean[12] is None
    assert fit_span_model(df.limit(0)).weights == {} and fit_span_model(df).weights


def test_looser_candidates_lie_in_no_strict_match(spark):
    # Invented numbers and addresses.
    texts = ["call 030 1234567 now", "tel 06 12 34 56 78.", "server 2001:db8::1 is up", "+1 415 555 2671", "std::abs 10:30:12 a::b 1.06 12 34", "mail joe [at] example [dot] org"]
    df = with_candidates(spark.createDataFrame(rows(texts), SCHEMA))
    got = {r["doc_id"] // 3: [(s["kind"], texts[r["doc_id"] // 3][s["start"] : s["end"]], s["strict"]) for s in r["spans"]] for r in df.collect()}
    assert got == {
        0: [("phone", "030 1234567", False)],
        1: [("phone", "06 12 34 56 78", False)],
        2: [("ip", "2001:db8::1", False)],
        3: [("phone", "+1 415 555 2671", True)],
        4: [],
        5: [("email", "joe [at] example [dot] org", False)],
    }


def test_hashes_do_not_depend_on_the_process():
    shingles = near_duplicates.shingle_hashes(b"a b c d e f", 5, near_duplicates.WordHashes())
    assert hashlib.sha256(shingles.tobytes()).hexdigest() == hashlib.sha256(near_duplicates.shingle_hashes(b"A b c d e f", 5, near_duplicates.WordHashes()).tobytes()).hexdigest()
    assert len(shingles) == 2
