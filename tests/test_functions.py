"""Tests for column expressions. Malformed JSON inputs are intentional."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from pollferry.functions.dates import (
    created_day,
    created_month,
    created_second,
    written_day,
)
from pollferry.functions.english import content_words, lemma, names, sentences
from pollferry.functions.json_text import (
    is_json,
    is_json_object,
    member_text,
    parse_object,
)
from pollferry.functions.lists import values_by_rank
from pollferry.functions.text import fingerprint, folded, single_spaced, words
from pollferry.schemas import TEXT, struct_type
from tests.support import MARCH_2019_EPOCH_SECONDS, make_object_id


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def apply(column_fn, texts) -> dict:
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return apply


def parse_json_type(text: str) -> type | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return type(json.loads(text, parse_constant=reject_constant))
    except ValueError:
        return None


def generate_mutations(valid_json: str) -> set[str]:
    """Return the input plus random variants with up to two characters inserted, deleted or replaced."""
    rng, mutations = random.Random(0), {valid_json}
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        replacement = "".join(rng.choices('{}[],:"\\ \t0e-x', k=rng.randrange(3)))
        mutations.add(
            valid_json[:start] + replacement + valid_json[start + rng.randrange(3) :]
        )
    return mutations


def test_json_validation_matches_strict_parser_on_fuzzed_input(evaluate):
    texts = generate_mutations(
        '{"a": [1, -2.5e3, "x\\n\\u00e9", true, null], "b": {"c": "}"}, "a": {}}'
    )
    texts |= {
        "",
        " ",
        "1",
        "1,2",
        "1 2",
        "NaN",
        '{"a":Infinity}',
        "{'a':1}",
        '{"a":1}]',
        "{},{}",
        '"x"',
        "[]",
        "01",
    }

    assert evaluate(is_json, texts) == {
        text: parse_json_type(text) is not None for text in texts
    }
    assert evaluate(is_json_object, texts) == {
        text: parse_json_type(text) is dict for text in texts
    }


@pytest.mark.parametrize(
    "sound",
    [
        '{"b": {"a": "inner"}, "a": "x\\ny", "c": [1]}',
        '{"a":{"b":[1],"a":"inner"},"c":2}',
    ],
)
def test_field_extraction_matches_strict_parser(evaluate, sound):
    for text, actual in evaluate(
        lambda col: member_text(col, "a"), generate_mutations(sound)
    ).items():
        expected = json.loads(text).get("a") if parse_json_type(text) is dict else None
        assert expected == (
            actual if isinstance(expected, str | None) else json.loads(actual)
        ), text


def test_null_input_is_not_valid_json(evaluate):
    assert (
        evaluate(is_json, [None]) == evaluate(is_json_object, [None]) == {None: False}
    )


def test_parses_fields_only_from_valid_json_objects(evaluate):
    expected = {
        '{"a":"x"}': "x",
        '{"a":7}': "7",
        '{"A":"x"}': None,
        '[{"a":"x"}]': None,
        '{"a":"x",': None,
        None: None,
    }
    assert (
        evaluate(lambda col: parse_object(col, struct_type(a=TEXT))["a"], expected)
        == expected
    )


def test_string_fields_preserve_numeric_literals(evaluate):
    numbers = ["1.10", "1e3", "12345678.5", "-0", "-0.0E+1", "7", "1" * 1200]
    expected = {f'{{"b": 2.50, "a" :\n{number}}}': number for number in numbers}
    expected |= {
        '{"\\u0061":1.0}': "1.0",
        '{"a":"{\\"a\\":1.0}"}': '{"a":1.0}',
        '{"a":1.}': None,
        '{"a":01.5}': None,
    }
    assert evaluate(lambda col: member_text(col, "a"), expected) == expected
    assert (
        evaluate(lambda col: parse_object(col, struct_type(a=TEXT))["a"], expected)
        == expected
    )


def test_parses_only_valid_dates_in_supported_formats(evaluate):
    valid = ["2020-02-29", "2020-02-29T23:59:59Z", "2020/02/29 00:00:00", "29/02/2020"]
    invalid = [
        *[
            "2019-02-29",
            "2020-2-29",
            "2020/02/29",
            "02/29/2020",
            "2020-02-29T24:00:00Z",
            "2020-02-29 10:00:00",
        ],
        *["2020-02-29\n", " 2020-02-29", "0000-01-01", "２０２０-02-29", "", None],
    ]
    assert evaluate(written_day, valid + invalid) == dict.fromkeys(
        valid, date(2020, 2, 29)
    ) | dict.fromkeys(invalid)


def test_extracts_object_id_timestamp_in_utc(evaluate):
    february_id = make_object_id(1, MARCH_2019_EPOCH_SECONDS - 1)
    march_id = make_object_id(1, MARCH_2019_EPOCH_SECONDS)
    max_id = "f" * 24
    assert evaluate(created_second, [max_id]) == {max_id: 2**32 - 1}
    assert evaluate(created_day, [february_id, march_id]) == {
        february_id: date(2019, 2, 28),
        march_id: date(2019, 3, 1),
    }
    assert evaluate(created_month, [february_id, march_id]) == {
        february_id: "2019-02",
        march_id: "2019-03",
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (folded, {" Éa ": "éa", "\tA": "\ta", "  ": None, None: None}),
        (single_spaced, {" a \t b\r\nc\n": "a b c", "a  b": "a  b"}),
        (words, {"CO2-tax, Ελλάδα!": ["co2", "tax", "ελλάδα"], "...": []}),
        (
            content_words,
            {"We should tax the 100 CO2 emitters": ["tax", "co2", "emitters"]},
        ),
        (
            sentences,
            {"It is 2.5  km. Why?\n\n - \nNo end": ["It is 2.5 km.", "Why?", "No end"]},
        ),
        (
            lemma,
            {
                "policies": "policy",
                "taxes": "tax",
                "children": "child",
                "rules": "rule",
                "class": "class",
            },
        ),
        (
            lemma,
            {
                "news": "news",
                "evening": "evening",
                "thing": "thing",
                "need": "need",
                "crisis": "crisis",
            },
        ),
        (
            lemma,
            {
                "stopped": "stop",
                "regulated": "regulate",
                "making": "make",
                "opened": "open",
                "taxed": "tax",
            },
        ),
        (
            names,
            {
                "The River Council met Ada in Elm Valley.": [
                    "River Council",
                    "Ada",
                    "Elm Valley",
                ],
                "River Council rules matter.": ["River Council"],
                "Rules matter to the EU.": ["EU"],
                "In Aland we fish.": ["Aland"],
                "STOP THIS NOW": [],
            },
        ),
    ],
)
def test_text_functions(evaluate, function, expected):
    assert evaluate(function, expected) == expected


def test_fingerprints_have_bounded_length_and_use_full_input(evaluate):
    fingerprints = evaluate(
        fingerprint,
        ["", "a", "x" * 63, "x" * 64, "x" * 100_000 + "a", "x" * 100_000 + "b"],
    )
    assert len(set(fingerprints.values())) == len(fingerprints)
    assert max(map(len, fingerprints.values())) == 64


def test_values_by_rank_is_stable_and_sorts_null_ranks_last(spark):
    items = [("unranked", None), ("z", 1), None, ("top", 5), (None, 9), ("a", 1)]
    df = spark.createDataFrame(
        [(items,), (None,)], "items array<struct<word: string, count: bigint>>"
    )
    rows = df.select(values_by_rank(F.col("items"), "word", "count")).collect()
    assert [row[0] for row in rows] == [["top", "z", "a", "unranked"], []]
