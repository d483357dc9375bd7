"""A synthetic export with frequent null, empty, duplicate and malformed values.

The data is skewed: one consultation holds a third of the responses. The malformed JSON strings are intentional.
"""

import random
from collections.abc import Callable

from pollferry.schemas import CORES, QUESTIONS, RESPONSES, STATISTICS
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    as_json,
    make_change_event,
    make_export_lines,
    make_object_id,
)

HOT_KEY = "7_Note[a]/b (2019)"
KEYS = [HOT_KEY, "", "Memo", "memo", "Draft", "Ω plan", "😀", "～", "f", "g", "h", None]
ORPHAN_KEYS = [" Draft ", "MEMO", "unknown", " "]
QUESTION_NUMBERS = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "4",
    "10",
    "03",
    "3a",
    "2\n",
    "",
    "12345678901",
]
CAMPAIGN_TEXT = "We the undersigned ask that the water rules be kept as they are, for rivers and for people alike."
TEXTS = [
    *[
        "Yes",
        " yes ",
        "NO",
        "",
        "  ",
        "\t",
        "K-1",
        " K-1",
        "k-1",
        "K-2",
        "K-3",
        "a@example.org",
        "Ελλάδα 😀",
    ],
    *[
        'Water, "water"\\ and\r\nrivers ',
        "Énergie co2 water",
        "x" * 70,
        CAMPAIGN_TEXT,
        CAMPAIGN_TEXT,
        CAMPAIGN_TEXT.upper(),
    ],
    f" {CAMPAIGN_TEXT}\n".replace(" the ", "\tthe  "),
]
DATES = [
    *[
        "2019-03-01",
        "2019-02-28T23:59:59Z",
        "2019/03/02 00:00:00",
        "02/03/2019",
        "29/02/2020",
        "2019-02-28",
    ],
    *[
        "2019-02-30",
        "2019-3-1",
        "2019-03-01T24:00:00Z",
        "2019-03-01T10:00:60Z",
        "2019/03/01",
        "2019-03-01\n",
    ],
    *[" 2019-03-01", "13/13/2019", "0000-01-01", "soon", ""],
]
PAYLOADS = [
    '{"geometry":{"type":"Point","coordinates":[1.5,2]},"country":"Aland"}',
    '{"geometry":{"coordinates":[-3e0,2.25]},"country":"Aland"}',
    '{"geometry":{"coordinates":["1",2]},"country":"Bland"}',
    '{"geometry":{"coordinates":[1,2,3]},"country":"Bland"}',
    '{"geometry":"{\\"coordinates\\":[1,2]}","country":"Bland"}',
    '{"geometry":{"coordinates":[4,5]}}',
    ' {"country": "\\u00c7land ", "geometry": {"coordinates": [null, 1]}}\n',
    *[
        '{"country":7}',
        '{"country":true}',
        '{"country":null}',
        '{"Country":"Aland"}',
        '{"country":""}',
        "{}",
    ],
    *[
        '{"country":"Aland"',
        '{"country":"Aland"} x',
        '{"country":"Aland"}]',
        "{'country':'Aland'}",
    ],
    *['[{"country":"Aland"}]', '"Aland"', "Aland", "null", "12", "", "  ", "\n"],
]
EMAILS = [
    "a@example.org",
    " A@Example.org ",
    "b@example.org",
    "",
    " ",
    *[f"u{n}@example.org" for n in range(25)],
]
INVALID_LINES = [
    "",
    " \t",
    "null",
    "12",
    '"text"',
    "[]",
    "]",
    "export resumed",
    "{}",
    "{} {}",
    '{"_id":{"$oid":"XYZ"}}',
]


class EdgeCaseExport:
    """Generates the tables of a synthetic edge-case export from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.serial = 0

    def tables(self) -> dict[str, list[dict]]:
        cores = self.delivered(self.core, 22)
        responses = self.delivered(self.response, 240)
        return {
            "cores": cores,
            "responses": responses,
            "questions": self.delivered(self.question, 60),
            "statistics": self.delivered(self.analysis, 40),
            "changes": self.changes(responses),
            "lines": self.lines(cores),
        }

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def pick(self, values):
        return self.maybe(self.random.choice(values))

    def some(self, factory: Callable, max_length: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_length))]
        )

    def delivered(self, factory: Callable[[], dict], count: int) -> list[dict]:
        documents = [factory() for _ in range(count)]
        documents += self.random.choices(documents, k=count // 6)
        self.random.shuffle(documents)
        return documents

    def new_id(self) -> str:
        self.serial += 1
        offset_days = self.random.choice([-1, 0, 0, 0, 1, 2, 400])
        offset_seconds = self.random.randrange(12) * 900 + self.random.choice(
            [-1, 0, 0, 1]
        )
        return make_object_id(
            self.serial,
            MARCH_2019_EPOCH_SECONDS + offset_days * 86_400 + offset_seconds,
        )

    def foreign_key(self, hot_share: float) -> str | None:
        return (
            HOT_KEY
            if self.random.random() < hot_share
            else self.random.choice(KEYS + ORPHAN_KEYS)
        )

    def core(self) -> dict:
        def pick_number() -> int | None:
            return self.pick([1, 2, 3, 4, 10])

        return {
            "_id": self.new_id(),
            "displayName": KEYS[self.serial % len(KEYS)],
            "name": self.pick(["pc_1", "pc_2", "Pc_3", "pc_😀", "pc_～", ""]),
            "type": self.pick(
                ["OPC_LAUNCHED", "OPC_LAUNCHED", "opc_launched", "ROADMAP"]
            ),
            "title": self.pick(TEXTS),
            "shortName": self.pick(["Short", ""]),
            "startDate": self.pick(DATES[:6] + DATES),
            "endDate": self.pick(DATES[:6] + DATES),
            "modifiedDate": self.pick(DATES),
            "units": self.pick(["A.1", "b.2", "É.3", ""]),
            "totalFeedbacks": self.pick(range(5, 15)),
            "feedbackStatus": self.pick(["OPEN", "open", "CLOSED"]),
            "owners": self.some(
                lambda: self.pick(["Ada", "Ada", "Ada ", "Bo", "", " "]), 3
            ),
            "links": self.some(
                lambda: {"parentId": pick_number(), "childId": pick_number()}, 5
            ),
            "sets": self.some(
                lambda: {
                    "order": self.pick([1, 2, 3]),
                    "questions": self.some(pick_number, 4),
                },
                3,
            ),
            "questions_metadata": self.maybe({"caseId": self.pick(["1", "2", "03"])}),
        }

    def answer(self) -> dict:
        sentiment = {
            "type": self.pick(["positive", "negative", "neutral", "Positive"]),
            "score": self.pick([0.1, 0.2, -0.3, 1.0, 1e-7]),
        }
        return {
            "question_number": self.pick(QUESTION_NUMBERS),
            "answer_text": self.pick(TEXTS),
            "nameAttachment": self.pick([None, None, "a.pdf", "A.pdf", "", "x/y.doc"]),
            "translated_answer": self.pick(
                [None, "", " ", "WATER and water-rights", "Rivers"]
            ),
            "source_language": self.pick(["en", "en", "EN", "fr", ""]),
            "group": self.pick(["pool-1", ""]),
            "main_sentiment_en": self.maybe(sentiment),
        }

    def response(self) -> dict:
        respondent = {
            "name": self.pick(["Ada", "Bo", ""]),
            "surname": self.pick(["Ash", "Birch"]),
            "email": self.pick(EMAILS),
            "ind_type": self.pick(["CITIZEN", "CITIZEN", "NGO"]),
            "companySize": self.pick(["SMALL", ""]),
            "countries": self.pick(PAYLOADS),
        }
        return {
            "_id": self.new_id(),
            "public_consultation_id": self.foreign_key(hot_share=0.3),
            "open_answers_language": self.pick(["en", "en", "EN"]),
            "user_info": self.maybe(respondent),
            "questions_answers_list": self.some(self.answer, 7),
        }

    def question(self) -> dict:
        return {
            "_id": self.new_id(),
            "public_consultation_id": self.foreign_key(hot_share=0.08),
            "question_number": self.pick(QUESTION_NUMBERS),
            "question_text": self.pick(["Why?", "How?"]),
            "is_open": self.pick(["true", "true", "false", "TRUE", ""]),
        }

    def analysis(self) -> dict:
        def make_keyword() -> dict:
            words = [
                "water",
                " Water",
                "rivers",
                "yes",
                "énergie",
                "co2",
                "water rules",
                " ",
            ]
            return {"lemma_count": self.pick([1, 2, 3]), "lemmatized": self.pick(words)}

        def make_entity() -> dict:
            return {
                "score": self.pick([0.25, 0.5]),
                "type": self.pick(["Person"]),
                "text": self.pick(["Ada", "ada"]),
            }

        total_answers = {
            "main_sentences_edmundson_classical": self.some(
                lambda: self.pick(TEXTS), 2
            ),
            "main_keywords_en": self.some(make_keyword, 5),
            "main_entities_en": self.some(make_entity, 4),
        }
        return {
            "_id": self.new_id(),
            "public_consultation_id": self.foreign_key(hot_share=0.03),
            "question_number": self.pick(QUESTION_NUMBERS[:6]),
            "total_answers": self.maybe(total_answers),
        }

    def changes(self, responses: list[dict]) -> list[dict]:
        ids = [row["_id"] for row in responses[:30]] + [
            self.new_id() for _ in range(10)
        ]

        def make_change() -> dict:
            document = {**self.response(), "_id": self.random.choice(ids)}
            return make_change_event(
                self.serial,
                self.random.choice(["insert", "replace", "delete"]),
                document,
            )

        return self.delivered(make_change, 90)

    def lines(self, cores: list[dict]) -> list[dict]:
        updated_cores = [{**self.core(), "_id": row["_id"]} for row in cores[:6]]
        documents_by_table = {
            CORES.name: [*cores[4:12], *updated_cores, *self.delivered(self.core, 12)],
            RESPONSES.name: self.delivered(self.response, 50),
            QUESTIONS.name: self.delivered(self.question, 20),
            STATISTICS.name: self.delivered(self.analysis, 20),
        }
        lines = []
        for name, rows in documents_by_table.items():
            texts = [
                *map(self.line, rows),
                *INVALID_LINES,
                '{"_id":{"$oid":123456789012345678901234},"displayName":"f"}',
            ]
            self.random.shuffle(texts)
            lines += make_export_lines(name, texts, first_id=len(lines))
        return lines

    def line(self, document: dict) -> str:
        fields = {**self.drifted(document), "extra": {"a": [[1, 2.0], None]}}
        text = as_json(fields, ensure_ascii=self.random.random() < 0.5)
        corrupt_variants = [
            text[: len(text) // 2],
            f"[{text}]",
            f"{text},",
            f"  {text} ",
            text.replace('"_id"', '"_ID"'),
        ]
        return (
            self.random.choice(corrupt_variants) if self.random.random() < 0.2 else text
        )

    def drifted(self, value):
        """Simulate schema drift by converting some numbers to strings and some strings to numbers or booleans."""
        if isinstance(value, dict):
            return {
                name: self.drifted(field_value) for name, field_value in value.items()
            }
        if isinstance(value, list):
            return [self.drifted(element) for element in value]
        replacements = {
            "1": 1,
            "2": 2,
            "true": True,
            "false": False,
            3: "3",
            4: 4.5,
            10: "10",
            0.2: "0.2",
        }
        return replacements.get(value, value) if self.random.random() < 0.3 else value
