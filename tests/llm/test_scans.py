"""The audit of filters and the licence scan against brute force, on made-up texts."""

from __future__ import annotations

import itertools
import random

from logtide.llm import audit, licenses
from logtide.llm.contamination import words_of

SIGNS = "#$%&*|"


def _fails(text: str, earlier: set[str]) -> str:
    words = text.split()
    checks = [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        any(c in text for c in SIGNS), text in earlier,
    ]
    return "".join(name for name, failed in zip("ABCDE", checks, strict=True) if failed)


def test_audit_equals_applying_the_filters_one_by_one(spark):
    deal = random.Random(5)
    texts = [None, "", "A B C", "few words $"] + [
        " ".join(deal.choice(["w%d", "W%d", "ÄW%d#"]) % deal.randrange(deal.choice([20, 900])) for _ in range(deal.choice([5, 120]))) for _ in range(12)
    ]
    docs = [(i, deal.choice(texts), deal.choice(["en", "de", None, ""]), 7) for i in range(120)]
    labels = [(i, deal.choice([0, 1, None]), deal.choice([0, 1])) for i in range(0, 120, 2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed int").repartition(5)
    counts = audit.failure_counts(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): r for r in audit.audit_orders(counts, "ABCDE").collect()}

    known, seen, failing = {i: (q == 1, t == 1) for i, q, t in labels}, set(), {}
    for i, text, _, _ in docs:
        failing[i] = _fails(text or "", seen)
        seen.add(text or "")
    parts = {lang or "" for _, _, lang, _ in docs}
    assert len(got) == len(parts) * 600
    for part in parts:
        ids, shapley = [i for i, _, lang, _ in docs if (lang or "") == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failing[i]]
                left = [i for i in left if name not in failing[i]]
                row = got[part, order, step]
                assert (row.kept, row.removed) == (len(left), len(gone))
                assert row.redundant == sum(name in failing[i] for i in ids) - len(gone)
                assert row.unique_fails == sum(failing[i] == name for i in ids)
                assert (row.good_lost, row.toxic_lost) == tuple(sum(known.get(i, (0, 0))[k] for i in gone) for k in (0, 1))
                shapley[name] += len(gone)
        assert all(row.shapley == shapley[order[step - 1]] for (p, order, step), row in got.items() if p == part)


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    counts = audit.failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert audit.audit_orders(counts, "ABCDE").count() == 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_notices_with_edits_are_those_within_the_bound():
    deal = random.Random(3)
    for label, notice in licenses.NOTICES:
        for _ in range(40):
            changed = list(notice)
            for _ in range(deal.randrange(len(notice) // licenses.CHARS_PER_EDIT + 3)):
                at = deal.randrange(1, len(changed) - 3)
                changed[at : at + deal.randrange(2)] = deal.choice(["q", ""])
            said = "".join(changed)
            text = f"Made up; {said.upper()}. No more"
            n_words, found = licenses.notices_in(text)
            assert n_words == len(words_of(text))
            spelt = " ".join(w.decode() for w in words_of(said))
            distance = _distance(spelt, notice)
            ours = [f for f in found if f["notice"] == notice]
            if distance > len(notice) // licenses.CHARS_PER_EDIT + 2:
                assert not ours, said
            elif distance <= len(notice) // licenses.CHARS_PER_EDIT and spelt.count("2") == notice.count("2"):
                assert ours and ours[0]["label"] == label and ours[0]["edits"] <= distance, said


def test_exact_notices_equal_a_search_word_by_word(spark, odd_docs, odd_texts):
    deal = random.Random(9)
    pool = "under the mit license apache license version 2 cc by nc by cc".split()
    texts = [*odd_texts, "Under the MIT-License; " * 3000, "cc by nc cc by nc", *(" ".join(deal.choices(pool, k=deal.randrange(400))) for _ in range(30))]
    for text in texts:
        words = [w.decode() for w in words_of(text)]
        want = {
            (label, at) for label, notice in licenses.EXACT_NOTICES.items()
            for at in range(len(words)) if words[at : at + len(notice.split())] == notice.split()
        }
        found = licenses.notices_in(text or "")[1]
        assert {(f["label"], f["first"]) for f in found if not f["edits"] and f["notice"] in licenses.EXACT_NOTICES.values()} == want
        for f in found:
            if not f["edits"]:
                assert " ".join(w.decode() for w in words_of(text[f["begin"] : f["end"]])) == f["notice"]
    assert licenses.find_notices(odd_docs).count() == len(odd_texts)
    assert licenses.find_notices(odd_docs.limit(0)).count() == 0


def test_another_version_is_another_licence():
    assert not licenses.notices_in("Apache License, Version 1.1, and Mozilla Public License version 1")[1]
