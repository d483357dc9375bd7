"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from pollferry.llm.pii import find_personal_data, fit_tagger, build_pattern_examples
from pollferry.llm.pii_patterns import KINDS, find_pattern_spans
from pollferry.llm.tagger import Tagger, viterbi_decode, init_tagger, loss_and_gradients
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_sorted_tuples

CARD_NUMBER = "4111111111111111"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int(c)
            for i, digit in enumerate(digits[::-1])
            for c in str(int(digit) * (1 + i % 2))
        )
        % 10
        == 0
    )


def generate_fake_pii(kind: str, rng: random.Random) -> str:
    if kind == "email":
        return f"{generate_text(rng, 1)}.{rng.randrange(99)}@{generate_text(rng, 1)}.example.org"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({rng.randint(200, 999)}) 555-{rng.randrange(10_000):04d}"
    prefix = str(rng.randint(4 * 10**14, 5 * 10**14))
    return next(
        prefix + check_digit
        for check_digit in "0123456789"
        if passes_luhn(prefix + check_digit)
    )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    rng = random.Random(9)
    texts = [
        f"{generate_text(rng, 30)} {generate_fake_pii(KINDS[n % 4], rng)} {generate_text(rng, 30)}"
        for n in range(600)
    ]
    return fit_tagger(
        build_pattern_examples(
            make_documents_df(spark, [*enumerate(texts), (None, None), (-1, "")])
        )
    )


def test_pattern_spans_match_reference_regexes():
    def extract_digits(value: str) -> str:
        return re.sub(r"\D", "", value)

    reference_patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    rng = random.Random(1)
    fragments = [
        *"..  -+@_(é1",
        "a@b.c",
        "1.2",
        "0255",
        "256",
        "+49 30",
        "1234",
        CARD_NUMBER,
        "x",
    ]
    for text in ("".join(rng.choices(fragments, k=14)) for _ in range(20_000)):
        assert find_pattern_spans(text) == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in enumerate(reference_patterns)
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(
        *(
            array + rng.normal(0, 0.2, array.shape)
            for array in init_tagger(3, 4, rng).parameters
        )
    )
    symbols = rng.integers(40, 60, (9, 5))
    tags = rng.integers(3, size=(9, 5))
    loss, gradients = loss_and_gradients(tagger, symbols, tags)
    for parameter, gradient in zip(tagger.parameters, gradients):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        parameter += perturbation
        assert loss_and_gradients(tagger, symbols, tags)[0] - loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        parameter -= perturbation


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 6, 1, 4])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))

    def brute_force_decode(scores: np.ndarray) -> tuple:
        paths = product(range(3), repeat=len(scores))
        return max(
            paths,
            key=lambda p: scores[range(len(p)), p].sum()
            + transitions[(0, *p), (*p, 0)].sum(),
        )

    expected = [
        tag
        for scores in np.split(emissions, np.cumsum(lengths)[:-1])
        for tag in brute_force_decode(scores)
    ]
    assert viterbi_decode(emissions, lengths, transitions).tolist() == expected


def test_unseen_values_are_fully_tagged_across_window_boundaries(tagger):
    rng = random.Random(10)
    cases = [
        (start % 4, start, generate_fake_pii(KINDS[start % 4], rng))
        for start in range(230, 630)
    ]
    texts = [
        f"{generate_text(rng, 300)[: start - 1]} {value} {generate_text(rng, 60)}"
        for _, start, value in cases
    ]
    exact_matches = [
        spans == [(kind + 1, offset, offset + len(value))]
        for spans, (kind, offset, value) in zip(tagger.spans(texts), cases)
    ]
    assert np.mean(exact_matches) >= 0.95
    assert not any(tagger.spans([generate_text(rng, 400) for _ in range(200)]))


def test_tagger_adds_spans_for_formats_missed_by_patterns(spark, tagger):
    text = f"bake mino (415) 555-0134 rase {CARD_NUMBER} tivo kemi.7[at]nopu.example.org zuba 2019 pura"
    [(spans, masked)] = collect_sorted_tuples(
        find_personal_data(make_documents_df(spark, [(1, text)]), tagger),
        "spans",
        "masked",
    )
    assert [(span.kind, span.by_pattern) for span in spans] == [
        ("email", False),
        ("card", True),
        ("phone", False),
    ]
    assert masked == "bake mino <phone> rase <card> tivo <email> zuba 2019 pura"


def test_handles_null_empty_duplicate_and_long_rows(spark, tagger):
    long_text = "ba" * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "𝄞 10.0.0.1"),
        (3, "𝄞 10.0.0.1"),
        (4, f"{long_text} a@b.example"),
        (None, CARD_NUMBER),
    ]
    actual = collect_sorted_tuples(
        find_personal_data(make_documents_df(spark, rows), tagger)
    )
    assert [
        (doc_id, [span[:3] for span in spans], masked)
        for doc_id, spans, masked in actual
    ] == [
        (1, [], ""),
        (2, [], ""),
        (3, [("ip", 2, 10)], "𝄞 <ip>"),
        (3, [("ip", 2, 10)], "𝄞 <ip>"),
        (4, [("email", 600_001, 600_012)], f"{long_text} <email>"),
        (None, [("card", 0, 16)], "<card>"),
    ]


def test_overlapping_spans_are_both_reported_and_masked_once(spark):
    [(_, spans, masked)] = collect_sorted_tuples(
        find_personal_data(make_documents_df(spark, [(1, "at me@10.0.0.1!")]), None)
    )
    assert ([span[:3] for span in spans], masked) == (
        [("email", 3, 14), ("ip", 6, 14)],
        "at <email>!",
    )


def test_fit_tagger_returns_none_for_corpus_without_pii(spark):
    assert (
        fit_tagger(
            build_pattern_examples(
                make_documents_df(spark, [(1, "only plain words here")])
            )
        )
        is None
    )
