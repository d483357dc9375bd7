"""Tests that compare approximate aggregates with exact results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from pollferry.plans.audits.profiles import (
    QUANTILES,
    approx_answer_size_quantiles,
    approx_distinct_respondents,
)
from tests.awkward import EdgeCaseExport
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    answer,
    response,
    write_parquet_export,
)


@pytest.fixture(scope="module")
def responses() -> list[dict]:
    """Return edge-case rows plus enough synthetic rows to force the sketches to approximate."""
    rng = random.Random(2)
    synthetic_rows = [
        response(
            10_000 + serial,
            answers=[
                answer(
                    "1",
                    "é" * int(rng.lognormvariate(3, 1.2)),
                    source_language=rng.choice(["en", None]),
                )
            ],
            second=MARCH_2019_EPOCH_SECONDS + rng.randrange(400 * 86_400),
            email=rng.choice(["u{}@example.org", " U{}@example.org"]).format(
                rng.randrange(40_000)
            ),
        )
        for serial in range(120_000)
    ]
    return synthetic_rows + EdgeCaseExport(9).tables()["responses"]


@pytest.fixture(scope="module")
def source(tmp_path_factory, responses) -> str:
    return write_parquet_export(
        tmp_path_factory.mktemp("estimates"), responses=responses
    )


def test_respondent_counts_are_within_five_percent(spark, responses, source):
    emails_by_period = defaultdict(list)
    for row in responses:
        email = ((row["user_info"] or {}).get("email") or "").strip(" ").lower()
        created_at = datetime.fromtimestamp(int(row["_id"][:8], 16), timezone.utc)
        for period in (
            (f"{created_at:%Y-%m}", f"{created_at:%Y}", "all") if email else ()
        ):
            emails_by_period[period].append(email)

    rows = approx_distinct_respondents(spark, source).collect()
    assert sorted(row.period for row in rows) == sorted(emails_by_period)
    for row in rows:
        assert row.row_count == len(emails_by_period[row.period])
        assert row.respondents == pytest.approx(
            len(set(emails_by_period[row.period])), rel=0.05, abs=2
        )


def test_size_quantiles_are_within_rank_error_tolerance(spark, responses, source):
    sizes_by_language = defaultdict(list)
    for row in {row["_id"]: row for row in responses}.values():
        for answer_entry in row["questions_answers_list"] or []:
            if answer_entry and answer_entry["answer_text"] is not None:
                sizes_by_language[answer_entry["source_language"]].append(
                    len(answer_entry["answer_text"].encode())
                )

    rows = approx_answer_size_quantiles(spark, source).collect()
    assert len(rows) == len(sizes_by_language)
    for row in rows:
        sorted_sizes = sorted(sizes_by_language[row.source_language])
        assert (row.answers, row.total_bytes, row.max_bytes) == (
            len(sorted_sizes),
            sum(sorted_sizes),
            sorted_sizes[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.002) * row.answers)
            max_rank = math.ceil((quantile + 0.002) * row.answers)
            assert row[name] in sorted_sizes[max(min_rank - 1, 0) : max_rank]
