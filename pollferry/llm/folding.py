"""Normalise text to plain lower-case words, so that obfuscation and formatting do not prevent a match."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from pollferry.llm.batches import (
    SPACE,
    build_character_table,
    encode_texts,
    look_up,
    collapse_spaces,
)

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS_TO_LETTERS = dict(
    zip("авсԁеһніјкмоԛрѕтԝхуαβεηικνορτυχωζ", "abcdehhijkmoqpstwxyabenikvoptuxwz")
)
# Leetspeak digits. A 1 may mean i or l, so these two letters are folded together as well.
_DIGITS_TO_LETTERS = dict(zip("0134578l", "oieastbi"))
# Leetspeak symbols. They only count as letters before a letter; at the end of a word they are punctuation.
_SYMBOLS_TO_LETTERS = dict(zip("@$!|", "asii"))

# Lookup table sentinel for characters to drop, such as invisible characters and combining accents.
_DROPPED = 0


@cache
def plain_table() -> np.ndarray:
    """Build a lookup table that lower-cases alphanumerics and maps other visible characters to spaces."""
    return build_character_table(_fold_plain_character, np.uint32)


@cache
def undisguising_table() -> np.ndarray:
    """Like ``plain_table``, but map accented, full-width and styled letters, homoglyphs and leetspeak to plain letters."""
    return build_character_table(_deobfuscate_character, np.uint32)


def fold_texts(
    texts: Sequence[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of all texts, with a space around every word, and each text's start offset."""
    codes, bounds = encode_texts(texts)
    codes = look_up(table, codes)
    dropped = np.flatnonzero(codes == _DROPPED)
    if len(dropped):
        codes = np.delete(codes, dropped)
        bounds = bounds - np.searchsorted(dropped, bounds)
    if table[ord("@")] != SPACE:
        _resolve_symbols(codes)
    return collapse_spaces(codes, bounds)


def _resolve_symbols(codes: np.ndarray) -> None:
    positions = np.flatnonzero(
        np.logical_or.reduce([codes == ord(symbol) for symbol in _SYMBOLS_TO_LETTERS])
    )
    if not len(positions):
        return
    run_ends = positions[np.r_[np.diff(positions) > 1, True]]
    in_word = codes[run_ends[np.searchsorted(run_ends, positions)] + 1] != SPACE
    letters = np.select(
        [codes[positions] == ord(symbol) for symbol in _SYMBOLS_TO_LETTERS],
        list(map(ord, _SYMBOLS_TO_LETTERS.values())),
    )
    codes[positions] = np.where(in_word, letters, SPACE)


def _fold_plain_character(character: str) -> int:
    if character.isalnum():
        return ord(character.lower()[0])
    return _DROPPED if unicodedata.category(character) in ("Mn", "Cf") else SPACE


def _deobfuscate_character(character: str) -> int:
    if character in _SYMBOLS_TO_LETTERS:
        return ord(character)
    if not character.isalnum():
        return _fold_plain_character(character)
    letter = chr(_fold_plain_character(unicodedata.normalize("NFKD", character)[0]))
    if not letter.isascii():
        letter = chr(_fold_plain_character(character))
    letter = _HOMOGLYPHS_TO_LETTERS.get(letter, letter)
    return ord(_DIGITS_TO_LETTERS.get(letter, letter))
