"""Check each job against hand-computed results for a small synthetic export with nulls, ties and duplicates."""

from datetime import date

import pytest

from pollferry.jobs import JOBS
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    analysis,
    answer,
    assert_same_rows,
    core,
    make_export_lines,
    make_object_id,
    question,
    response,
    collect_dicts,
    write_parquet_export,
)

SECONDS_PER_DAY = 86_400
R1, R2, R3, R4, R5, R6 = (
    make_object_id(0, MARCH_2019_EPOCH_SECONDS + day_offset * SECONDS_PER_DAY)
    for day_offset in (0, 1, 4, 5, 6, 7)
)

WATER = core(
    2,
    type="OPC_LAUNCHED",
    title="Water",
    shortName="W",
    units="ENV",
    feedbackStatus="OPEN",
    totalFeedbacks=5,
    startDate="2019-03-02",
    endDate="03/03/2019",
    modifiedDate="2019/03/04 10:00:00",
    owners=["Bo", None, "Ada", "Bo", " "],
    links=[{"parentId": 3, "childId": 2}, {"parentId": 1, "childId": 2}, None],
    sets=[
        {"questions": [1]},
        {"order": 2, "questions": [2, 9, 2]},
        None,
        {"order": 1, "questions": [3, 2]},
    ],
    questions_metadata={"caseId": "3"},
)
CORES = [
    core(1, name="old", type="ROADMAP", links=[], sets=[{"order": 1}], owners=["Gone"]),
    WATER,
    WATER,
    core(
        3,
        "m",
        startDate="2019-03-05",
        endDate="2019-02-30",
        owners=["Ada"],
        totalFeedbacks=1,
        sets=[{"order": 7}],
    ),
    core(4, None, startDate="2019-03-05T00:00:00Z", endDate="2019-03-04"),
]
QUESTIONS = [
    question(1, "1", question_text="Old?", is_open="false"),
    question(2, "1", question_text="Why?"),
    question(3, "2", question_text="Which?", is_open="TRUE"),
    question(4, "3", question_text="Id?", is_open=None),
    question(5, "1", "m", question_text="Agree?", is_open="false"),
    question(6, None),
]


def make_submission(
    day_offset: int,
    consultation_key: str | None,
    answers: list | None,
    **user_info: str,
) -> dict:
    return response(
        0,
        consultation_key,
        answers,
        MARCH_2019_EPOCH_SECONDS + day_offset * SECONDS_PER_DAY,
        **user_info,
    )


def make_free_text_answer(
    text: str, language: str, sentiment: str, score: float, **fields: str
) -> dict:
    main_sentiment = {"type": sentiment, "score": score}
    return answer(
        "1",
        text,
        source_language=language,
        nameAttachment="a.pdf",
        main_sentiment_en=main_sentiment,
        **fields,
    )


FIRST_RESPONSE = make_submission(
    0,
    "k",
    [
        None,
        make_free_text_answer("Ja 𝄞", "de", "positive", 0.5, group="g"),
        answer("2", " Yes"),
        answer("2", "no"),
        answer("3", " X1 "),
        answer("3", "X2"),
    ],
    name="Ann",
    surname="Lee",
    email=" Ann@Example.org",
    ind_type="NGO",
    companySize="SMALL",
    countries='{"country":"Aland","geometry":{"coordinates":[2,1]}}',
)
RESPONSES = [
    FIRST_RESPONSE,
    FIRST_RESPONSE,
    make_submission(
        1,
        "k",
        [
            make_free_text_answer(
                "Non", "fr", "negative", -0.5, translated_answer="No"
            ),
            answer("2", "yes"),
            answer("03", " "),
        ],
        name="",
        email="ann@example.org",
        countries='{"country":"Aland","geometry":{"coordinates":[1,9]}}',
    ),
    make_submission(4, "k", None, countries='{"country":'),
    make_submission(
        5,
        "m",
        [answer("1", None, nameAttachment="")],
        email="bo@example.org",
        countries='{"country":7}',
    ),
    make_submission(
        6,
        None,
        [answer("1", "Oui", source_language="fr", nameAttachment="b")],
        countries=" ",
    ),
    make_submission(7, "K", []) | {"user_info": None},
]
STATISTICS = [
    analysis(1, "1", main_entities_en=[{"text": "Outdated"}]),
    analysis(
        2,
        "1",
        main_sentences_edmundson_classical=["S.", None],
        main_keywords_en=[
            {"lemma_count": count, "lemmatized": lemma}
            for count, lemma in [(None, "n"), (2, "b"), (5, "t"), (2, "a")]
        ],
        main_entities_en=[
            {"score": 0.2, "type": "Place", "text": "Elm"},
            {"text": "Oak"},
            {"score": 0.6, "type": "Place", "text": "Elm"},
        ],
    ),
    analysis(
        3,
        "2",
        "m",
        main_entities_en=[
            {"score": 0.7, "type": "Place", "text": "Elm"},
            {"score": 1.0},
        ],
    ),
    analysis(4, None, main_entities_en=[{"text": "Nowhere"}]),
]
# Some lines are intentionally corrupted.
EXPORT_LINES = make_export_lines(
    "public_consultations",
    [
        '{"is_open": true, "_id": {"$oid": "a"}, "question_number": 3, "question_text": "\\u00e9?"}',
        '{"is_open": "TRUE", "public_consultation_id": "k", "Question_text": "other"}',
        '{"is_open": "TRUE", "public_consultation_id": "k", "Question_text": "other"}',
        '{"is_open": null',
        "{}",
    ],
) + make_export_lines(
    "question_total_answers",
    [
        '{"question_number": 2, "total_answers": {"main_sentences_edmundson_classical": [null, "S."],'
        ' "main_keywords_en": [{"lemma_count": 3, "lemmatized": 5}, {}],'
        ' "main_entities_en": [{"score": 1, "type": "Place", "text": "Elm"}]}}',
        '{"public_consultation_id": "k", "total_answers": {"main_keywords_en": []}}',
        "[]",
    ],
    first_id=6,
)


def attachment_paths(consultation_key: str, file_name: str) -> list[str]:
    folders = ("UploadedFiles", "ExtractedFiles", "TranslatedFiles")
    return [
        f"attachments/{consultation_key}/999999/{folder}/no-feedback-id/{file_name}"
        for folder in folders
    ]


def march_date(day: int) -> date:
    return date(2019, 3, day)


AUTHORS = ["Bo", "Ada", "Bo", " "]
WATER_METADATA = ["pc_k", "k", "Water", "OPEN", "EUSurvey", AUTHORS]
WHY = ["k_1", "Why?", "1", "open"]
WHICH = ["k_2", "Which?", "2", "close"]
CASE = ["k_3", "Id?", "3", "close"]
ANN = [" X1 ", "Ann Lee", "NGO", "SMALL"]
NOBODY = [None] * 4
ANALYSED_QUESTION_FIELDS = [
    "pc_k",
    "1",
    "open",
    "k",
    "Water",
    "W",
    "k",
    "OPC_LAUNCHED",
    "en",
]
PERIOD_FIELDS = ["2019-03-02", "03/03/2019", "EUSurvey", "ENV"]
ANALYSIS_ARRAYS = [
    ["S.", None],
    [[None, 2, 5, 2], ["n", "b", "t", "a"]],
    [[0.2, None, 0.6], ["Place", None, "Place"], ["Elm", "Oak", "Elm"]],
]
EXPECTED_ATTACHMENTS = [["a.pdf", attachment_paths("k", "a.pdf")[0]]]

EXPECTED_ROWS = {
    "load_export_questions": [
        [1, "a", None, "3", "é?", "true", "open"],
        [2, None, "k", None, None, "TRUE", "closed"],
        [3, None, "k", None, None, "TRUE", "closed"],
        [5, None, None, None, None, None, "closed"],
    ],
    "load_export_question_stats": [
        [6, "sentence", 2, None, "2", "S.", None, None, None],
        [6, "keyword", 1, None, "2", "5", 3, None, None],
        [6, "keyword", 2, None, "2", None, None, None, None],
        [6, "entity", 1, None, "2", "Elm", None, "Place", 1.0],
    ],
    "keyed_consultations": [
        [R1, 2, *WATER_METADATA, None, "open", *WHY, "Ja 𝄞"],
        [R1, 3, *WATER_METADATA, 1, "close", *WHICH, " Yes"],
        [R1, 4, *WATER_METADATA, 1, "close", *WHICH, "no"],
        [R1, 5, *WATER_METADATA, 1, "close", *CASE, " X1 "],
        [R1, 6, *WATER_METADATA, 1, "close", *CASE, "X2"],
        [R2, 1, *WATER_METADATA, None, "open", *WHY, "Non"],
        [R2, 2, *WATER_METADATA, 1, "close", *WHICH, "yes"],
        [
            R4,
            1,
            "pc_m",
            "m",
            None,
            None,
            "BRP",
            ["Ada"],
            None,
            "section",
            "m_1",
            "Agree?",
            "1",
            "close",
            None,
        ],
    ],
    "keyed_feedbacks": [
        [R1, 2, "pc_k", "1", None, None, "open", "Ja 𝄞", "en", None, "g", "Aland", ANN],
        [R1, 3, "pc_k", "2", 1, 1, "closed", " Yes", "en", None, None, "Aland", ANN],
        [R1, 4, "pc_k", "2", 1, 1, "closed", "no", "en", None, None, "Aland", ANN],
        [R1, 5, "pc_k", "3", 1, None, "closed", " X1 ", "en", None, None, "Aland", ANN],
        [R1, 6, "pc_k", "3", 1, None, "closed", "X2", "en", None, None, "Aland", ANN],
        [
            R2,
            1,
            "pc_k",
            "1",
            None,
            None,
            "open",
            "Non",
            "en",
            "No",
            None,
            "Aland",
            NOBODY,
        ],
        [R2, 2, "pc_k", "2", 1, 1, "closed", "yes", "en", None, None, "Aland", NOBODY],
        [R2, 3, "pc_k", "03", None, None, None, " ", "en", None, None, "Aland", NOBODY],
        [R4, 1, "pc_m", "1", None, None, "closed", None, "en", None, None, "7", NOBODY],
    ],
    "keyed_analytics": [
        [
            R1,
            2,
            *ANALYSED_QUESTION_FIELDS,
            "NGO",
            "SMALL",
            *PERIOD_FIELDS,
            [["positive", 0.5], *ANALYSIS_ARRAYS],
            AUTHORS,
        ],
        [
            R2,
            1,
            *ANALYSED_QUESTION_FIELDS,
            None,
            None,
            *PERIOD_FIELDS,
            [["negative", -0.5], *ANALYSIS_ARRAYS],
            AUTHORS,
        ],
    ],
    "consultation_documents": [
        [
            *["k", "pc_k", "Water", "OPEN", "EUSurvey", "BATCH", ["Bo", "Ada", " "]],
            [[1, [CASE, WHICH]], [2, [WHICH, WHICH]], [None, [WHY]]],
        ],
        ["m", "pc_m", None, None, "BRP", "BATCH", ["Ada"], [[7, []]]],
    ],
    "feedback_documents": [
        [
            *[R1, "pc_k", "EUSurvey", "en", "Ann Lee", "NGO"],
            [
                ["1", "Why?", "open", "Ja 𝄞", None],
                ["2", "Which?", "closed", " Yes", None],
                ["2", "Which?", "closed", "no", None],
                ["3", "Id?", "closed", " X1 ", None],
                ["3", "Id?", "closed", "X2", None],
            ],
            EXPECTED_ATTACHMENTS,
        ],
        [
            *[R2, "pc_k", "EUSurvey", "en", None, None],
            [
                ["1", "Why?", "open", "Non", "No"],
                ["2", "Which?", "closed", "yes", None],
                ["03", None, None, " ", None],
            ],
            EXPECTED_ATTACHMENTS,
        ],
        [R3, "pc_k", "EUSurvey", "en", None, None, [], []],
        [
            R4,
            "pc_m",
            "BRP",
            "en",
            None,
            None,
            [["1", "Agree?", "closed", None, None]],
            [["", attachment_paths("m", "")[0]]],
        ],
    ],
    "user_documents": [
        ["ann@example.org", "", "Lee", "NGO", "Aland", 2, R2, ["old", "pc_k"]],
        ["bo@example.org", None, None, None, "7", 1, R4, ["pc_m"]],
    ],
    "question_analytics_documents": [
        [
            "k",
            "1",
            2,
            "negative",
            0.0,
            ["S."],
            ["t", "b", "a", "n"],
            ["Elm", "Elm", "Oak"],
        ],
        ["m", "2", 0, None, None, [], [], ["Elm"]],
    ],
    "attachment_copy_manifest": [
        [R1, 2, "a.pdf", "de", *attachment_paths("k", "a.pdf")],
        [R2, 1, "a.pdf", "fr", *attachment_paths("k", "a.pdf")],
        [R4, 1, "", None, *attachment_paths("m", "")],
        [R5, 1, "b", "fr", None, None, None],
    ],
    "attachment_path_collisions": [
        [attachment_paths("k", "a.pdf")[0], 2, 2, 2, R1, R2]
    ],
    "consultation_dates_typed": [
        [make_object_id(1), "k", None, None, None, "missing", None],
        [make_object_id(2), "k", march_date(2), march_date(3), march_date(4), "ok", 2],
        [make_object_id(3), "m", march_date(5), None, None, "invalid", None],
        [make_object_id(4), None, march_date(5), march_date(4), None, "reversed", None],
    ],
    "out_of_period_responses": [
        [R1, "k", march_date(1), "early", 1],
        [R3, "k", march_date(5), "late", 2],
    ],
    "response_field_profile": [
        ["public_consultation_id", 6, 1, 0, 3, 1],
        ["open_answers_language", 6, 0, 0, 1, 2],
        ["user_info.name", 6, 4, 1, 2, 3],
        ["user_info.surname", 6, 5, 0, 1, 3],
        ["user_info.email", 6, 3, 0, 3, 16],
        ["user_info.ind_type", 6, 5, 0, 1, 3],
        ["user_info.companySize", 6, 5, 0, 1, 5],
        ["user_info.countries", 6, 1, 1, 5, 52],
        ["questions_answers_list.question_number", 11, 1, 0, 4, 2],
        ["questions_answers_list.answer_text", 11, 2, 1, 9, 4],
        ["questions_answers_list.nameAttachment", 11, 7, 1, 3, 5],
        ["questions_answers_list.translated_answer", 11, 10, 0, 1, 2],
        ["questions_answers_list.source_language", 11, 8, 0, 2, 2],
        ["questions_answers_list.group", 11, 10, 0, 1, 1],
        ["questions_answers_list.main_sentiment_en.type", 11, 9, 0, 2, 8],
    ],
    "country_payload_audit": [
        ["ok", 2, 2, R1],
        ["malformed", 1, 1, R3],
        ["not_text", 1, 1, R4],
        ["blank", 1, 1, R5],
        ["missing", 1, 0, R6],
    ],
    "question_set_coverage": [
        ["k", "1", 2, 1, 2, "ambiguous"],
        ["k", "2", 1, 3, 2, "ambiguous"],
        ["k", "3", 1, 1, 1, "ok"],
        ["k", "9", 0, 1, 0, "undefined"],
        ["k", "03", 0, 0, 1, "undefined"],
        ["m", "1", 1, 0, 1, "unlisted"],
    ],
    "collection_counts": [
        ["cores", 5, 4, 2, 1],
        ["user_total_answers", 7, 6, 3, 1],
        ["public_consultations", 6, 6, 2, 0],
        ["question_total_answers", 4, 4, 2, 0],
    ],
    "feedback_total_reconciliation": [
        ["k", 5, 3, -2, "short"],
        ["m", 1, 1, 0, "equal"],
        ["K", None, 1, None, "no_core"],
    ],
    "response_link_counts": [["EUSurvey", 64, 32, 3], ["BRP", 0, 4, 3]],
    "response_case_ids": [
        [R1, "pc_k", "X1", 2, "conflict"],
        [R2, "pc_k", None, 0, "missing"],
        [R3, "pc_k", None, 0, "missing"],
        [R4, "pc_m", None, 0, "not_asked"],
    ],
    "translation_backlog": [
        ["k", "de", 1, 1, 4, 1],
        ["k", "fr", 1, 0, 0, 0],
        [None, "fr", 1, 1, 3, 1],
    ],
    "geo_responses_by_country": [
        ["k", "Aland", 2, 2 / 3, 1.0, 9.0],
        ["k", None, 1, 1 / 3, None, None],
        ["m", "7", 1, 1.0, None, None],
        ["K", None, 1, 1.0, None, None],
    ],
    "entity_index": [
        ["Place", "Elm", 3, 2, 0.5, ["m", "k"]],
        [None, "Oak", 1, 1, None, ["k"]],
    ],
    "owner_portfolio": [
        ["Ada", 2, 1, 1, 4, 3, ["ENV"]],
        ["Bo", 1, 1, 1, 3, 2, ["ENV"]],
    ],
    "closed_answer_distribution": [
        ["k", "2", "yes", 2, 1.0, 1],
        ["k", "2", "no", 1, 0.5, 2],
        ["k", "3", "x1", 1, 1.0, 1],
        ["k", "3", "x2", 1, 1.0, 1],
    ],
    "closed_answers_by_user_type": [
        ["k", "2", "NGO", "yes", 1, 1, 1.0],
        ["k", "2", "NGO", "no", 1, 1, 1.0],
        ["k", "2", None, "yes", 1, 1, 1.0],
        ["k", "3", "NGO", "x1", 1, 1, 1.0],
        ["k", "3", "NGO", "x2", 1, 1, 1.0],
    ],
    "question_response_rates": [
        ["k", "1", 3, 2, 2 / 3, 0],
        ["k", "2", 3, 2, 2 / 3, 1],
        ["k", "3", 3, 1, 1 / 3, 1],
        ["m", "1", 1, 0, 0.0, 0],
    ],
    # Both scored answers share a kind and language, so rolling up those dimensions leaves the metrics unchanged.
    "sentiment_by_stakeholder": [
        [
            kind_bit + user_bits + language_bit,
            kind,
            user_type,
            company_size,
            language,
            *metrics,
        ]
        for kind_bit, kind in [(0, "EUSurvey"), (8, None)]
        for language_bit, language in [(0, "en"), (1, None)]
        for user_bits, user_type, company_size, metrics in [
            (0, "NGO", "SMALL", [1, 1, 1, 0, 0.5]),
            (0, None, None, [1, 1, 0, 1, -0.5]),
            (2, "NGO", None, [1, 1, 1, 0, 0.5]),
            (2, None, None, [1, 1, 0, 1, -0.5]),
            (4, None, "SMALL", [1, 1, 1, 0, 0.5]),
            (4, None, None, [1, 1, 0, 1, -0.5]),
            (6, None, None, [2, 2, 1, 1, 0.0]),
        ]
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    tables = {
        "cores": CORES,
        "responses": RESPONSES,
        "questions": QUESTIONS,
        "statistics": STATISTICS,
        "lines": EXPORT_LINES,
    }
    return write_parquet_export(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(spark, source, job):
    assert_same_rows(collect_dicts(JOBS[job](spark, source)), EXPECTED_ROWS[job])
