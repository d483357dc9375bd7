"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns detect the standard formats. A character-level tagger also scans the full text for what they miss,
such as a phone number without a country code or an email address written with "[at]". The tagger is trained on
labelled spans. If no labels are available, ``build_pattern_examples`` generates them from the corpus.
"""

import random
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pollferry.llm.batches import encode_texts, map_texts
from pollferry.llm.pii_patterns import KINDS, Span, is_valid, find_pattern_spans
from pollferry.llm.rows import ROW_KEY_COLUMN, keyed_texts, text_or_empty
from pollferry.llm.tagger import Tagger, to_input_symbols, train_tagger
from pollferry.llm.training import bounded_sample

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_FINDINGS_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct(_SPAN_FIELDS | {"by_pattern": pa.bool_()})),
        "masked": pa.string(),
    }
)
_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        {
            "topic": pa.string(),
            "text": pa.string(),
            "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        }
    )
)

_CONTEXT_CHARS = 48
_TRAINING_WINDOW = 72
_WINDOWS_PER_EXAMPLE = 4
# The tagger processes windows in batches and needs larger chunks than other operators to fill them.
_CHUNK_BYTES = 2**21

# Templates for non-PII numbers and symbols. Each 9 is a placeholder for any digit.
_NON_PII_FORMATS = (
    "9 99 999 9999 99999 999999 9.9 9.99 9.9.9 99.99.9999 9999-99-99 99/99/9999 99:99 99:99:99 9,999 999,999 "
    "9,999,999 $99.99 99% (9999) 9999-9999 +9 +99% #999 @name v9.99.9 a9f99c9e example.org [9] (see) e.g."
).split()


def find_personal_data(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``masked`` text, in which each span is replaced by its kind.

    A span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``by_pattern`` flag. All
    pattern matches are kept. A tagger span is added if it overlaps no pattern match, does not split a word and passes
    validation for its kind. Spans are sorted in ``KINDS`` order, then by start. If ``tagger`` is ``None``, only the
    patterns are used.

    Null texts are treated as empty and have no spans. Text length is unlimited. Rows are processed independently, so
    null IDs and duplicate rows pass through. Other columns are ignored. Empty input produces empty output.
    """

    def detect_pii(texts: list[str]) -> list[dict]:
        return list(
            map(
                _build_findings,
                texts,
                tagger.spans(texts) if tagger else [[]] * len(texts),
            )
        )

    findings = keyed_texts(documents).select(
        ROW_KEY_COLUMN,
        map_texts(detect_pii, _FINDINGS_TYPE, "text", _CHUNK_BYTES).alias("found"),
    )
    return findings.select(f"{ROW_KEY_COLUMN}.doc_id", "found.*")


def fit_tagger(
    examples: DataFrame, max_rows: int = 8_000, steps: int = 500, seed: int = 0
) -> Tagger | None:
    """Train on up to ``max_rows`` short examples, each a ``text`` with ``spans`` (``kind``, ``start`` and ``end``).

    Null texts and span lists are treated as empty. Returns ``None`` if there are no labelled spans to train on.
    """
    passages = examples.select(
        text_or_empty().alias("text"), F.array_compact("spans").alias("spans")
    ).distinct()
    rows = (
        bounded_sample(passages, max_rows)
        .orderBy(F.xxhash64("text", "spans"), "text")
        .take(max_rows)
    )
    return _train_on_rows(rows, steps, seed) if any(row.spans for row in rows) else None


def build_pattern_examples(documents: DataFrame, per_topic: int = 1_000) -> DataFrame:
    """Build labelled examples for ``fit_tagger``, hash-sampling up to ``per_topic`` per topic from all documents.

    The topics cover the context around each kind of pattern match, numbers that match no pattern, and random
    positions with or without an inserted non-PII value. Half of the matches are rewritten in a format that the
    patterns do not recognise, since those are the cases the tagger needs to detect.
    """
    examples = map_texts(
        lambda texts: list(map(_extract_examples, texts)), _EXAMPLES_TYPE, "text"
    )
    candidates = keyed_texts(documents).select(F.inline(examples))
    return bounded_sample(candidates, per_topic, "topic").drop("topic")


def _train_on_rows(rows: list[Row], steps: int, seed: int) -> Tagger:
    codes, bounds = encode_texts([*(row.text for row in rows), " " * _TRAINING_WINDOW])
    tags = np.zeros(len(codes), np.int8)
    for row, offset in zip(rows, bounds + 1):
        for span in row.spans or []:
            tags[offset + span.start : offset + span.end] = KINDS.index(span.kind) + 1
    # Sample windows around the centre of each passage. Avoid those that truncate a span, as their labels are ambiguous.
    centred_starts = np.repeat(
        (bounds[:-2] + bounds[1:-1] - _TRAINING_WINDOW) // 2, _WINDOWS_PER_EXAMPLE
    )
    max_jitter = np.repeat(
        np.maximum(np.diff(bounds[:-1]) - _TRAINING_WINDOW, _CONTEXT_CHARS) // 2,
        _WINDOWS_PER_EXAMPLE,
    )
    starts = (
        centred_starts
        + np.random.default_rng(seed).integers(-max_jitter, max_jitter + 1)
    ).clip(0, len(codes) - _TRAINING_WINDOW)
    valid_starts = starts[
        (tags[starts] == 0) & (tags[starts + _TRAINING_WINDOW - 1] == 0)
    ]
    window_indices = (valid_starts if len(valid_starts) else starts)[
        :, None
    ] + np.arange(_TRAINING_WINDOW)
    return train_tagger(
        to_input_symbols(codes)[window_indices],
        tags[window_indices],
        len(KINDS) + 1,
        steps=steps,
        seed=seed,
    )


def _build_findings(text: str, tagged: Sequence[tuple[int, int, int]]) -> dict:
    pattern_spans = find_pattern_spans(text)
    pattern_mask = bytearray(len(text) if tagged else 0)
    for span in pattern_spans if tagged else ():
        pattern_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    predicted_spans = [Span(tag - 1, start, end) for tag, start, end in tagged]
    accepted_spans = {
        span
        for span in predicted_spans
        if 1 not in pattern_mask[span.start : span.end] and _is_valid_span(text, span)
    }
    spans = sorted([*pattern_spans, *accepted_spans])
    records = [
        {
            **span._asdict(),
            "kind": KINDS[span.kind],
            "by_pattern": span not in accepted_spans,
        }
        for span in spans
    ]
    return {"spans": records, "masked": _mask_spans(text, spans)}


def _is_valid_span(text: str, span: Span) -> bool:
    splits_word = any(
        0 < boundary < len(text) and text[boundary - 1 : boundary + 1].isalnum()
        for boundary in (span.start, span.end)
    )
    return not splits_word and is_valid(KINDS[span.kind], text[span.start : span.end])


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= offset:
            parts += [text[offset:start], f"<{KINDS[kind]}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _extract_examples(text: str) -> list[dict]:
    """Extract at most one example per topic. The RNG is seeded from the text, so task retries are deterministic."""
    rng = random.Random(f"{len(text)} {text[len(text) // 2 :][:64]}")
    spans = find_pattern_spans(text)

    def build_example(
        topic: str, start: int, end: int, replacement: str, kind: str | None = None
    ) -> dict:
        """Substitute ``replacement`` for ``text[start:end]`` and add context, stopping at neighbouring spans."""
        context_start = max(
            [
                start - _CONTEXT_CHARS,
                0,
                *(span.end for span in spans if span.end <= start),
            ]
        )
        context_end = min(
            [end + _CONTEXT_CHARS, *(span.start for span in spans if span.start >= end)]
        )
        labels = (
            [
                {
                    "kind": kind,
                    "start": start - context_start,
                    "end": start - context_start + len(replacement),
                }
            ]
            if kind
            else []
        )
        return {
            "topic": topic,
            "text": text[context_start:start] + replacement + text[end:context_end],
            "spans": labels,
        }

    examples = []
    for kind, start, end in {
        span.kind: span for span in rng.sample(spans, len(spans))
    }.values():
        value = (
            _random_format_variant(KINDS[kind], text[start:end], rng)
            if rng.random() < 0.5
            else text[start:end]
        )
        examples.append(build_example(KINDS[kind], start, end, value, KINDS[kind]))

    space_offset = text.find(" ", rng.randint(0, len(text)))
    digit_match = re.compile(r"[0-9]").search(text, max(space_offset, 0))
    non_pii_value = "".join(
        str(rng.randrange(10)) if char == "9" else char
        for char in rng.choice(_NON_PII_FORMATS)
    )
    for topic, offset, replacement in [
        rng.choice(
            [
                ("plain", space_offset, ""),
                ("harmless", space_offset, f" {non_pii_value}"),
            ]
        ),
        ("number", digit_match.start() if digit_match else -1, ""),
    ]:
        if offset >= 0 and not any(span.start <= offset < span.end for span in spans):
            examples.append(build_example(topic, offset, offset, replacement))
    return examples


def _random_format_variant(kind: str, value: str, rng: random.Random) -> str:
    digits = "".join(filter(str.isdigit, value))
    if kind == "email":
        return value.replace("@", rng.choice(["[at]", "(at)", " [at] ", " (at) "]))
    if kind == "ip":
        return value.replace(".", "[.]")
    if kind == "card":
        return rng.choice(" -.").join(
            digits[start : start + 4] for start in range(0, len(digits), 4)
        )
    parts = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice(
        [
            "({}) {}-{}".format(*parts),
            "-".join(parts),
            ".".join(parts),
            f"00{value[1:]}",
        ]
    )
