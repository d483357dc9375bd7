"""Cases not covered by the SQL comparison tests: long chains, parameters and boundary values. All data is synthetic."""

import time

import pytest

from pollferry.plans.audits.fanout import approx_hot_consultations
from pollferry.plans.audits.questionnaires import (
    answers_without_parent,
    reworded_question_responses,
)
from pollferry.plans.documents.delivery import response_load_batches, review_sample
from pollferry.plans.reports.free_text import campaign_answers
from pollferry.plans.reports.keywords import consultation_top_keywords, keyword_mentions
from pollferry.plans.reports.links import question_link_closure
from pollferry.plans.respondents.identity import respondent_identity_groups
from pollferry.plans.respondents.resubmissions import superseded_submissions
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    analysis,
    answer,
    core,
    make_object_id,
    question,
    response,
    collect_sorted_tuples,
    write_parquet_export,
)


def test_transitive_closure_covers_long_link_chain(spark, tmp_path):
    root_id, length = 2**60, 600
    chain = [
        {"childId": root_id + step + 1, "parentId": root_id + step}
        for step in range(length)
    ]
    source = write_parquet_export(
        tmp_path, cores=[core(1, links=[*chain, None, {"childId": 1}])]
    )
    closure = question_link_closure(spark, source)
    assert closure.count() == closure.distinct().count() == length * (length + 1) // 2
    invalid_condition = f"distance != question_id - ancestor_id OR is_root != (ancestor_id = {root_id}) OR in_loop"
    assert closure.filter(invalid_condition).isEmpty()


def test_question_in_cycle_is_its_own_ancestor(spark, tmp_path):
    links = [
        {"childId": child, "parentId": parent}
        for child, parent in [(1, 2), (2, 1), (3, 1), (4, 4), (1, 2)]
    ]
    closure = question_link_closure(
        spark, write_parquet_export(tmp_path, cores=[core(1, links=links)])
    )
    assert collect_sorted_tuples(
        closure, "question_id", "ancestor_id", "distance", "in_loop"
    ) == [
        (1, 1, 2, True),
        (1, 2, 1, True),
        (2, 1, 1, True),
        (2, 2, 2, True),
        (3, 1, 1, False),
        (3, 2, 2, False),
        (4, 4, 1, True),
    ]


def test_long_chain_of_emails_and_case_ids_resolves_to_one_identity(spark, tmp_path):
    chain = [
        response(
            serial,
            answers=[answer("1", f"K-{(serial + 1) // 2}")],
            email=f"u{serial // 2}@example.org",
        )
        for serial in range(300)
    ]
    email_as_case_id = response(300, answers=[answer("1", "u0@example.org")])
    source = write_parquet_export(
        tmp_path,
        cores=[core(1, questions_metadata={"caseId": "1"})],
        responses=[*chain, email_as_case_id],
    )
    groups = respondent_identity_groups(spark, source).drop("feedback_id")
    assert collect_sorted_tuples(groups) == [(make_object_id(0), 300, 150)] * 300 + [
        (make_object_id(300), 1, 0)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_resubmissions_for_skewed_respondent_are_linked_across_partitions(
    spark, tmp_path
):
    responses = [
        response(serial, answers=[answer("1", str(serial // 2))], email="a@example.org")
        for serial in range(400)
    ]
    result = superseded_submissions(
        spark, write_parquet_export(tmp_path, responses=responses)
    )
    assert collect_sorted_tuples(result.drop("consultation_key", "email")) == [
        (
            make_object_id(serial),
            make_object_id(serial + 1),
            make_object_id(399),
            serial % 2,
        )
        for serial in range(399)
    ]


def test_oversized_response_leaves_gap_in_batch_numbers(spark, tmp_path):
    texts = ["éé", "x" * 26, None, "y"]
    responses = [
        response(serial, answers=[answer("1", text)])
        for serial, text in enumerate(texts)
    ]
    source = write_parquet_export(tmp_path, responses=responses)
    batches = response_load_batches(spark, source, batch_bytes=10)
    assert collect_sorted_tuples(batches, "batch_no", "responses", "text_bytes") == [
        (0, 2, 30),
        (3, 2, 1),
    ]
    with pytest.raises(ValueError, match="positive"):
        response_load_batches(spark, source, batch_bytes=0)


def test_larger_sample_extends_smaller_sample_regardless_of_row_order(spark, tmp_path):
    responses = [
        response(serial, ind_type=[None, "NGO"][serial % 2]) for serial in range(30)
    ]
    source = write_parquet_export(tmp_path / "a", cores=[core(1)], responses=responses)
    reordered_source = write_parquet_export(
        tmp_path / "b", cores=[core(1)], responses=responses[::-1] * 2
    )
    small_sample = review_sample(spark, source, per_stratum=2)
    large_sample = review_sample(spark, reordered_source, per_stratum=4)
    assert (small_sample.count(), large_sample.count()) == (4, 8)
    assert collect_sorted_tuples(small_sample) == collect_sorted_tuples(
        large_sample.filter("draw_no <= 2")
    )


def test_hot_key_threshold_is_inclusive(spark, tmp_path):
    keys = (
        ["hot"] * 7
        + ["warm"] * 6
        + [str(number) for number in range(337)]
        + [None] * 50
    )
    source = write_parquet_export(
        tmp_path, responses=[response(serial, key) for serial, key in enumerate(keys)]
    )
    assert collect_sorted_tuples(approx_hot_consultations(spark, source)) == [
        ("hot", 7, 350)
    ]


def test_long_answers_are_not_truncated(spark, tmp_path):
    prefix = "filler " * 20_000
    suffixes = ["water", "water", "WATER", "rivers", "rivers"]
    responses = [
        response(serial, answers=[answer("1", prefix + suffix, source_language="en")])
        for serial, suffix in enumerate(suffixes)
    ]
    statistics = [analysis(1, "1", main_keywords_en=[{"lemmatized": "Rivers"}])]
    source = write_parquet_export(tmp_path, responses=responses, statistics=statistics)
    assert collect_sorted_tuples(
        campaign_answers(spark, source), "wording", "responses", "share"
    ) == [(prefix + "water", 3, 0.6)]
    assert collect_sorted_tuples(
        keyword_mentions(spark, source), "keyword", "answers"
    ) == [("rivers", 2)]


def test_keyword_ties_are_broken_by_code_point(spark, tmp_path):
    keywords = [
        {"lemma_count": 1, "lemmatized": word} for word in ("😀", "～", "é", "Z")
    ]
    source = write_parquet_export(
        tmp_path, statistics=[analysis(1, "1", main_keywords_en=keywords)]
    )
    assert collect_sorted_tuples(
        consultation_top_keywords(spark, source, top=3), "keyword_rank", "keyword"
    ) == [
        (1, "z"),
        (2, "é"),
        (3, "～"),
    ]


def test_response_is_attributed_to_question_version_as_of_submission(spark, tmp_path):
    def make_question_version(offset: int, text: str | None, number: str = "1") -> dict:
        return question(0, number, question_text=text) | {
            "_id": make_object_id(offset, MARCH_2019_EPOCH_SECONDS + offset)
        }

    questions = [
        make_question_version(10, "Why?"),
        make_question_version(20, None),
        make_question_version(30, "How?"),
        make_question_version(40, "Once", number="2"),
    ]
    answers = [answer("1"), answer("1", "no"), answer("2")]
    responses = [
        response(0, answers=answers, second=MARCH_2019_EPOCH_SECONDS + offset)
        for offset in (5, 19, 30)
    ]
    responses.append(
        response(0, answers=[answer("1", " ")], second=MARCH_2019_EPOCH_SECONDS + 25)
    )
    result = reworded_question_responses(
        spark,
        write_parquet_export(
            tmp_path, responses=responses * 2, questions=questions * 2
        ),
    )
    counts = collect_sorted_tuples(result, "wording_no", "question_text", "responses")
    assert counts == [(1, "Why?", 2), (2, None, 0), (3, "How?", 1)]


def test_blank_parent_answer_is_treated_as_missing(spark, tmp_path):
    links = [{"childId": 2, "parentId": 1}] * 2 + [
        {"childId": 3, "parentId": 2},
        {"childId": 2},
    ]
    answer_lists = [
        [answer("1"), answer("2")],
        [answer("2"), answer("1", " "), answer(None)],
        [answer("1"), answer("02")],
    ]
    responses = [
        response(serial, answers=answers) for serial, answers in enumerate(answer_lists)
    ]
    result = answers_without_parent(
        spark,
        write_parquet_export(
            tmp_path, cores=[core(1, links=links)], responses=responses * 2
        ),
    )
    assert collect_sorted_tuples(result) == [("k", 2, 1, 2, 1)]


def test_answers_that_collide_when_concatenated_count_as_changed(spark, tmp_path):
    versions = [
        [answer("1", "2:x"), answer("", "same")],
        [answer("1:2", "x"), answer("", "same"), answer("3", None)],
    ]
    responses = [
        response(serial, answers=answers, email="a@example.org")
        for serial, answers in enumerate(versions)
    ]
    result = superseded_submissions(
        spark, write_parquet_export(tmp_path, responses=responses)
    )
    assert collect_sorted_tuples(result, "changed_questions") == [(2,)]


def test_keyword_count_has_little_effect_on_runtime_for_long_answer(spark, tmp_path):
    text = " ".join(f"w{number % 2_000}" for number in range(200_000))
    responses = [response(1, answers=[answer("1", text, source_language="en")])]
    elapsed_seconds = {}
    for num_keywords in (10, 2_000):
        statistics = [
            analysis(
                1,
                "1",
                main_keywords_en=[
                    {"lemmatized": f"w{number}"} for number in range(num_keywords)
                ],
            )
        ]
        source = write_parquet_export(
            tmp_path / str(num_keywords), responses=responses, statistics=statistics
        )
        start_time = time.time()
        assert (
            collect_sorted_tuples(
                keyword_mentions(spark, source), "answers", "occurrences"
            )
            == [(1, 100)] * num_keywords
        )
        elapsed_seconds[num_keywords] = time.time() - start_time
    assert elapsed_seconds[2_000] < 3 * elapsed_seconds[10] + 5
