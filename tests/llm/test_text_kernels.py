"""The small routines that run inside tasks, against plain versions of themselves."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollferry.llm.batches import decode_code_points, iter_text_chunks
from pollferry.llm.cgk import ALPHABET_SIZE, Walk, window_columns, window_keys
from pollferry.llm.edit_distance import substring_edit_distance, within_edit_distance
from pollferry.llm.edit_pairs import EditPairs
from pollferry.llm.folding import fold_texts, plain_table, undisguising_table
from pollferry.llm.hashing import distinct_row_indices
from pollferry.llm.shingles import shingle_sets
from tests.llm.corpus import edit_distance, apply_random_edits

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def test_the_banded_distance_agrees_with_the_full_table():
    chance = random.Random(1)
    for _ in range(3000):
        one = "".join(chance.choices("abé", k=chance.randrange(25)))
        other = apply_random_edits(chance, one, chance.randrange(7), "abé")
        distance = edit_distance(one, other)
        assert [within_edit_distance(one, other, limit) for limit in range(6)] == [
            distance <= limit for limit in range(6)
        ]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh ", "aaaaaaaaaaaab"])
def test_the_distance_of_long_texts_with_scattered_edits_is_exact(letters):
    chance = random.Random(2)
    for _ in range(100):
        one = "".join(chance.choices(letters, k=chance.randrange(40, 160)))
        other = apply_random_edits(chance, one, chance.randrange(1, 9), letters)
        distance = edit_distance(one, other)
        assert within_edit_distance(one, other, distance) and not within_edit_distance(
            one, other, distance - 1
        )


@pytest.mark.parametrize("letters", ["ab", "abcdefé𝄞 ", "aaaaaaaaaaaab "])
def test_the_distances_of_many_pairs_at_once_agree_with_the_full_table(letters):
    chance, texts = random.Random(3), []
    for size in [*range(100), *range(8)]:
        one = "".join(chance.choices(letters, k=size))
        texts += [one, apply_random_edits(chance, one, chance.randrange(14), letters)]
    distances = np.array(
        [edit_distance(one, other) for one, other in zip(texts[::2], texts[1::2])]
    )
    ones = np.arange(0, len(texts), 2)
    shared = "".join(chance.choices(letters, k=1_500))
    for pairs in (
        EditPairs(texts),
        EditPairs([shared + text + shared for text in texts]),
    ):
        for limits in (
            distances,
            np.maximum(distances - 1, 0),
            np.full(len(ones), 5),
            distances[::-1],
        ):
            assert (
                pairs.within(ones, ones + 1, limits).tolist()
                == (distances <= limits).tolist()
            )


@thorough_settings
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_the_best_match_agrees_with_the_full_table(pattern, text):
    assert substring_edit_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ \t\n\x0b\x00\xa0", "x" * 8, "y" * 31])).map(
            "".join
        ),
        min_size=2,
    )
)
def test_hashed_shingles_overlap_like_the_shingles_themselves(texts):
    def plain(text: str) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        return (
            {tuple(words[first : first + 3]) for first in range(max(len(words) - 2, 1))}
            if words
            else set()
        )

    hashed = [set(shingles.tolist()) for shingles in shingle_sets(texts, 3)]
    expected = list(map(plain, texts))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_window_keys_are_equal_exactly_where_the_sampled_coordinates_of_the_embeddings_are():
    chance = np.random.default_rng(2)
    walk = Walk.draw(12, 4, chance)
    symbols = chance.integers(ALPHABET_SIZE - 3, ALPHABET_SIZE, 2000).astype(np.uint8)

    def sampled(window: np.ndarray) -> tuple:
        embedding, at = [], 0
        for moves in walk.moves:
            embedding.append(window[at] if at < len(window) else None)
            at += at < len(window) and moves[window[at]]
        return tuple(embedding[step] for step in walk.samples)

    starts = np.arange(len(symbols) - 12)
    keys = window_keys(window_columns(symbols, starts, 12), walk.transitions()).tolist()
    samples = [sampled(symbols[start : start + 12]) for start in starts]
    assert (
        len(set(keys))
        == len(set(samples))
        == len(set(zip(keys, samples)))
        < len(starts)
    )


def test_chunks_hold_whole_texts_in_order_and_survive_bad_bytes():
    # The last text is deliberately not UTF-8.
    texts = pa.array([b"skipped", b"ab", None, b"c" * 30, b"", b"d\xff"]).view(
        pa.string()
    )[1:]
    chunks = list(iter_text_chunks(texts, 8))
    assert len(chunks) > 1
    assert sum(chunks, []) == ["ab", "", "c" * 30, "", "d\ufffd"]
    assert list(iter_text_chunks(texts[:0])) == []


def test_folding_keeps_texts_apart_and_undoes_disguises():
    def fold(texts: list[str], table: np.ndarray) -> list[str]:
        codes, bounds = fold_texts(texts, table)
        return [
            decode_code_points(codes[start:end]).strip()
            for start, end in zip(bounds, bounds[1:])
        ]

    assert fold(["Año  2,\n ok! ", "", "...", "x\u200by"], plain_table()) == [
        "año 2 ok",
        "",
        "",
        "xy",
    ]
    assert fold(["$CUM!! m0r0n", "ѕсum ｓcúm 𝐬cum", "@"], undisguising_table()) == [
        "scum moron",
        "scum scum scum",
        "",
    ]


@thorough_settings
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.sampled_from([0, 1, 2**32, 2**62, -(2**63)]))
    )
)
def test_one_of_each_distinct_row_is_kept(rows):
    kept = distinct_row_indices(*np.array(rows, np.int64).reshape(-1, 2).T)
    assert sorted(rows[place] for place in kept) == sorted(set(rows))
