"""Patterns against plain regular expressions, and the field's consistency, on made-up data."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from tessera.llm.private_data import LABELS, SAME_KIND, Messages, find_private_data, fit_field, mask_private_data, pattern_spans

# All addresses and numbers here are made up for the tests.
CARD = "4111 1111 1111 1111"


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return [(k, *m.span()) for k, p, ok in rules for m in re.finditer(p, text) if ok(m[0])]


def test_patterns_match_plain_expressions():
    rng = random.Random(9)
    pieces = ["a", "b.", "@", "@x.y", ".", "-", " ", "+", "+1", "(", ") ", "12", "7", "0", "255", "1.2.3.4", "é", "%", CARD, "x@y.z", "300.1.1.1", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("9" * 200_000 + "a" * 200_000) == []


def made_up_texts():
    rng = random.Random(1)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    return [f"call +1 {number()} or write to ann.{i}@mail.example.com in {rng.randint(1, 99)} days, order {rng.randint(1000, 99999)}" for i in range(200)]


def test_field_carries_labels_to_similar_tokens(spark):
    field = fit_field(made_up_texts())
    text = "Her number is +1 (212) 555-7788. In 12 days, call 555-7788 again; order 48213 is paid."
    found = pattern_spans(text)
    assert found == [("phone", 14, 31)]
    assert [(k, text[s:e]) for k, s, e in field.added_spans(text, found)] == [("phone", "555-7788")]
    rows = [(1, text, "clash"), (2, None, "x"), (3, "", None), (None, "no data", None), (1, text, "clash")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id or 0, len(r.base), len(r.spans)) for r in find_private_data(df, field).collect()))
    assert got == [(0, 0, 0), (1, 1, 2), (1, 1, 2), (2, 0, 0), (3, 0, 0)]
    clean = {r.doc_id: r for r in mask_private_data(df, field).collect()}
    assert clean[1].text == "Her number is <phone>. In 12 days, call <phone> again; order 48213 is paid."
    assert (clean[2].text, clean[None].text, clean[1].spans) == (None, "no data", "clash")
    assert find_private_data(df.limit(0), field).count() == 0


def test_field_without_evidence():
    assert fit_field([]).added_spans("a 555-7788 b", []) == []


def test_field_needs_no_pattern_match_in_the_text(spark):
    field = fit_field([f"write to user{i}@mail.example.com in {i % 90} days" for i in range(100, 300)])
    text = "Write to user123@müller.example today, or in 12 days."
    assert pattern_spans(text) == []
    df = spark.createDataFrame([(1, text), (2, "In 12 days, not today.")], "doc_id long, text string")
    found = {r.doc_id: (r.base, [tuple(s) for s in r.spans]) for r in find_private_data(df, field).collect()}
    assert found == {1: ([], [("email", 9, 31)]), 2: ([], [])}
    clean = {r.doc_id: r.text for r in mask_private_data(df, field).collect()}
    assert clean == {1: "Write to <email> today, or in 12 days.", 2: "In 12 days, not today."}


def enumerated(own, chain, skip, follow, agree):
    """Label probabilities, and expected label pairs on the chain, summed over every labelling."""
    single, pairs, total = np.zeros(own.shape), np.zeros((LABELS, LABELS)), 0.0
    for labels in itertools.product(range(LABELS), repeat=len(own)):
        score = sum(own[i, y] for i, y in enumerate(labels))
        score += sum(follow[labels[a], labels[b]] for a, b in chain) + sum(agree[labels[a], labels[b]] for a, b in skip)
        weight = np.exp(score)
        total += weight
        for i, y in enumerate(labels):
            single[i, y] += weight
        for a, b in chain:
            pairs[labels[a], labels[b]] += weight
    return single / total, pairs / total


def test_messages_against_enumeration():
    rng = np.random.default_rng(2)
    own, follow = rng.normal(size=(4, LABELS)), rng.normal(size=(LABELS, LABELS))
    links = lambda pairs: np.array(pairs, np.int64).reshape(-1, 2)
    for chain, skip, error in (([(0, 1), (1, 2)], [(0, 3)], 1e-5), ([], [], 1e-12), ([(0, 1), (1, 2), (2, 3)], [(0, 3)], 0.05)):  # the last has a loop
        messages = Messages(links(chain), links(skip))
        belief = messages.beliefs(own, follow, 1.5 * SAME_KIND, 100)
        single, pairs = enumerated(own, chain, skip, follow, 1.5 * SAME_KIND)
        assert np.abs(belief - single).max() < error
        assert np.abs(messages.expected_pairs(False, follow) - pairs).max() < error


def test_field_finds_numbers_that_run_into_each_other():
    rng = random.Random(3)

    def card(valid):
        digits = [rng.randint(0, 9) for _ in range(15)]
        check = -sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10
        return "".join(map(str, [*digits, check if valid else (check + 5) % 10]))

    texts = made_up_texts() + [f"paid with {card(True)} today, parcel {card(False)} was sent from 10.2.{i}.7 on" for i in range(150)]
    field = fit_field(texts)
    good, other, bad = card(True), card(True), card(False)
    text = f"Paid {good} {other} then. Call +1 (212) 555-7788 10.2.3.4 now. Parcel {bad} {good} left."
    found = pattern_spans(text)
    assert [k for k, _, _ in found] == ["ip"]
    added = [(k, text[s:e]) for k, s, e in field.added_spans(text, found)]
    assert added == [("card", good), ("card", other), ("phone", "+1 (212) 555-7788"), ("card", good)]
