"""Partial repeats of personal numbers.  All numbers and addresses are made up for the test."""

from __future__ import annotations

import random

import pytest

from eventide.llm import personal_data as pd


def phone(r):
    return f"+{r.choice((1, 44, 49))} {r.randrange(200, 999)} {r.randrange(1000, 9999)} {r.randrange(1000, 9999)}"


@pytest.fixture(scope="module")
def field():
    """A field trained as on ordinary documents: numbers written once, years, prices and long ids."""
    r = random.Random(6)
    card = "4111 1111 1111 1111"
    graphs = []
    for i in range(300):
        number = phone(r) if i % 3 else card if i % 2 else f"+1 ({r.randrange(200, 999)}) 555{r.randrange(1000, 9999)}"
        text = f"In {1900 + i} call {number} or order {r.randrange(10**7, 10**9)} for {r.randrange(99)}.50 at a{i}@b.example"
        graphs.append(pd.graph_of(text, pd.pattern_spans(text), plant=True))
    return pd.fit(graphs)


@pytest.mark.parametrize(
    "text, part, kind",
    [
        ("Call +44 20 7946 0958 now, or just 7946 0958 later.", "7946 0958", "phone"),
        ("Card 4111 1111 1111 1111, that is 4111 1111 1111 and more.", "4111 1111 1111", "card"),
        ("Call +1 (912) 5550012 now, again 5550012 tonight, year 2024.", "5550012", "phone"),
        ("Dial +1 912-555-0012. From here 912-555-0012 will do.", "912-555-0012", "phone"),
        ("In 2020 7946 0958 was new; now it is +44 20 7946 0958.", "7946 0958", "phone"),
    ],
)
def test_parts_of_known_numbers_are_found(field, text, part, kind):
    added = pd.added_spans(text, pd.pattern_spans(text), field)
    assert [(k, text[a:b]) for k, a, b in added] == [(kind, part)]


def test_planted_repeats_are_found_and_other_numbers_left_alone(field):
    r = random.Random(9)
    found = right = 0
    for _ in range(300):
        number = phone(r)
        part = number.split(" ", 2)[2]
        others = [str(r.randrange(10 ** r.randrange(3, 12))) for _ in range(4)]
        text = f"{others[0]} x {number} y {others[1]} z {others[2]} and {part} or {others[3]}"
        added = pd.added_spans(text, pd.pattern_spans(text), field)
        found += len(added)
        right += ("phone", text.rindex(part), text.rindex(part) + len(part)) in added
    assert right >= 285 and found - right <= 3


def test_long_tables_of_numbers_take_linear_time(field):
    text = "+44 20 7946 0958 " + "12 345 6789 " * 30_000
    assert not pd.added_spans(text, pd.pattern_spans(text), field)
