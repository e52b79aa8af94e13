"""Spans of secrets, with made-up credentials."""

import math
import random
import re
import string

import pytest
from corpora import frame

from ratingrift.llm import secret_scan
from ratingrift.llm.secret_scan import guess_cost, scan, spans

# All credentials here are made up for the test.
HEX = "0123456789abcdef" * 2


def base_spans(text):
    """The three known shapes by their plain patterns, one after the other."""
    shapes = [(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
              (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return sorted((m.start(), kind, m.end()) for kind, (shape, good) in enumerate(shapes) for m in re.finditer(shape, text) if good(m))


def test_known_shapes_stay():
    rng = random.Random(4)
    parts = ["password", "PassWd", "secret", "TOKEN", "api_key", "apikey", ":", "=", " ", '"', "'", "abc", "hunter22x", HEX, "AKIA",
             "AKIA" + "Q7" * 9, "é", "\n", "AKIAAKIA", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=8))
        assert [s for s in spans(text) if s[1] < 3] == base_spans(text), text


def test_guess_costs_tell_secrets_from_words():
    assert guess_cost("password") < guess_cost("Password1") < guess_cost("kX9#vQ2$")
    assert guess_cost("aaaaaaaaaaaa") < 4 and guess_cost("qwertyuiop") < 4 and guess_cost("20240131") < 5
    assert guess_cost("zR7!pL0@xW3%") > 10 > guess_cost("welcome2024")
    assert guess_cost("ab" * 20_000) < float("inf")


def test_values_in_context(spark):
    text = "my pwd: zR7!pL0@xW3%q and the password: welcome, é passphrase = 'Tr0ub4dor&3xyzQ9'"
    docs = frame(spark, [text, None, "", text], ids=[1, None, 2, 1])
    got = sorted((r.doc_id or 0, [(s.kind, text[s.start: s.end]) for s in r.found]) for r in scan(docs).collect())
    found = [("strong", "zR7!pL0@xW3%q"), ("assign", "password: welcome"), ("strong", "Tr0ub4dor&3xyzQ9")]
    assert got == [(0, []), (1, found), (1, found), (2, [])]
    assert scan(docs.limit(0)).count() == 0


def test_names_with_further_parts_and_letters_that_are_no_word(spark):
    values = {"secret_key = zR7!pL0@xW3%": True, "secretKey: zR7!pL0@xW3%": True, "AWS_SECRET_ACCESS_KEY=zR7!pL0@xW3%": True,
              "pwd=qzxvkjwpfm": True, "pwd=Wonderfully": False, "the secretary is zR7!pL0@xW3%": False}
    # The made-up password is copied, and still no word.
    texts = [*values, "pwd=qzxvkjwpfm", "how wonderfully", "wonderfully done"]
    got = {texts[r.doc_id]: any(s.kind == "strong" for s in r.found) for r in scan(frame(spark, texts, ids=list(range(9)))).collect()}
    assert got == values | {t: False for t in texts[7:]}


@pytest.mark.parametrize("n", [6, 12])
def test_random_values_cost_about_their_length(n):
    rng = random.Random(n)
    value = "".join(rng.choices(string.ascii_letters + string.digits, k=n))
    assert n < guess_cost(value) < 1.8 * n


def part_costs(part: str, rank_of: dict[str, int]) -> list[float]:
    """All prices of one part, each by its own rule."""
    low, costs = part.lower(), []
    capital = 0.3 * (part != low)
    character = lambda c: math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)
    if len(part) == 1:
        return [character(part) + capital]
    if low in rank_of:
        costs.append(1 + math.log10(rank_of[low]) + capital)
    if re.fullmatch(r"(19|20)\d\d", part):
        costs.append(math.log10(120))
    elif len(part) in (6, 8) and secret_scan.DATE.fullmatch(part):
        costs.append(math.log10(36_500))
    if len(part) > 2 and len(set(low)) == 1:
        costs.append(character(part[0]) + math.log10(len(part)))
    if len(part) > 2 and all(low[i: i + 2] in secret_scan.NEXT for i in range(len(part) - 1)):
        costs.append(math.log10(94 * len(part)))
    return costs


def test_guess_cost_is_the_least_of_all_segmentations():
    rng, rank_of = random.Random(8), {"pass": 3, "word": 40, "password": 1, "ab": 9, "år": 7}
    # Made-up values from parts that overlap.
    parts = ["pass", "Word", "1999", "aaa", "qwe", "x", "7", "år", "ab", "!", "311299"]
    for _ in range(150):
        value = "".join(rng.choices(parts, k=4))[:11]
        best = [0.0]
        for end in range(1, len(value) + 1):
            best.append(min(best[i] + cost for i in range(end) for cost in part_costs(value[i:end], rank_of)))
        cuts = range(1 << len(value) - 1) if len(value) < 8 else []
        every = [sum(min(part_costs(p, rank_of), default=math.inf) for p in segments(value, cut)) for cut in cuts]
        assert guess_cost(value, rank_of) == pytest.approx(min(every, default=best[-1]))
        assert (guess_cost(value, rank_of, 6.0) >= 6.0) == (guess_cost(value, rank_of) >= 6.0)


def segments(value: str, cut: int) -> list[str]:
    places = [0, *(i + 1 for i in range(len(value) - 1) if cut >> i & 1), len(value)]
    return [value[a:b] for a, b in zip(places, places[1:])]


def test_a_very_long_value_is_read_as_far_as_needed():
    assert guess_cost("zR7!pL0@" * 2_000_000, enough=10.0) >= 10.0
