"""Declared schemas of the source store's collections, its change log and its raw export lines."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()

# Standard column name for the consultation key, regardless of the source collection.
CONSULTATION_KEY = "consultation_key"
QUESTION_KEY = (CONSULTATION_KEY, "question_number")
ANSWERS_FIELD = "questions_answers_list"


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Collection:
    """Schema and keys of a collection in the source store.

    ``key`` is the field that identifies the consultation. Documents with the same ``natural_key`` are versions of
    the same record. ``body`` contains all fields except ``_id``.
    """

    name: str
    key: str
    natural_key: tuple[str, ...]
    body: StructType

    @property
    def schema(self) -> StructType:
        """The table schema, where ``_id`` is a plain string."""
        return StructType([StructField("_id", TEXT), *self.body])

    @property
    def json_schema(self) -> StructType:
        """The JSON document schema, where the id is wrapped as ``"_id": {"$oid": ...}``."""
        return StructType(
            [StructField("_id", struct_type(**{"$oid": TEXT})), *self.body]
        )


CORES = Collection(
    name="cores",
    key="displayName",
    natural_key=("displayName",),
    body=struct_type(
        displayName=TEXT,
        name=TEXT,
        type=TEXT,
        title=TEXT,
        shortName=TEXT,
        startDate=TEXT,
        endDate=TEXT,
        modifiedDate=TEXT,
        units=TEXT,
        totalFeedbacks=INTEGER,
        feedbackStatus=TEXT,
        owners=ArrayType(TEXT),
        links=ArrayType(struct_type(parentId=INTEGER, childId=INTEGER)),
        sets=ArrayType(struct_type(order=INTEGER, questions=ArrayType(INTEGER))),
        questions_metadata=struct_type(caseId=TEXT),
    ),
)

RESPONDENT_SCHEMA = struct_type(
    name=TEXT, surname=TEXT, email=TEXT, ind_type=TEXT, companySize=TEXT, countries=TEXT
)

ANSWER_SCHEMA = struct_type(
    question_number=TEXT,
    answer_text=TEXT,
    nameAttachment=TEXT,
    translated_answer=TEXT,
    source_language=TEXT,
    group=TEXT,
    main_sentiment_en=struct_type(type=TEXT, score=NUMBER),
)

RESPONSES = Collection(
    name="user_total_answers",
    key="public_consultation_id",
    natural_key=("_id",),
    body=struct_type(
        public_consultation_id=TEXT,
        open_answers_language=TEXT,
        user_info=RESPONDENT_SCHEMA,
        questions_answers_list=ArrayType(ANSWER_SCHEMA),
    ),
)

QUESTIONS = Collection(
    name="public_consultations",
    key="public_consultation_id",
    natural_key=("public_consultation_id", "question_number"),
    body=struct_type(
        public_consultation_id=TEXT,
        question_number=TEXT,
        question_text=TEXT,
        is_open=TEXT,
    ),
)

STATISTICS = Collection(
    name="question_total_answers",
    key="public_consultation_id",
    natural_key=("public_consultation_id", "question_number"),
    body=struct_type(
        public_consultation_id=TEXT,
        question_number=TEXT,
        total_answers=struct_type(
            main_sentences_edmundson_classical=ArrayType(TEXT),
            main_keywords_en=ArrayType(
                struct_type(lemma_count=INTEGER, lemmatized=TEXT)
            ),
            main_entities_en=ArrayType(struct_type(score=NUMBER, type=TEXT, text=TEXT)),
        ),
    ),
)

COLLECTIONS = (CORES, RESPONSES, QUESTIONS, STATISTICS)

CHANGES_TABLE = "response_changes"
RESPONSE_CHANGES_SCHEMA = StructType(
    [
        *struct_type(change_id=INTEGER, operation=TEXT, changed_at=TimestampNTZType()),
        *RESPONSES.schema,
    ]
)

LINES_TABLE = "export_lines"
EXPORT_LINES_SCHEMA = struct_type(
    line_id=INTEGER, collection_name=TEXT, file_name=TEXT, line_text=TEXT
)

TABLE_NAMES = (
    *[collection.name for collection in COLLECTIONS],
    CHANGES_TABLE,
    LINES_TABLE,
)


def responses_with_answer_fields(*answer_fields: str) -> Collection:
    """Return the responses collection with its answer schema pruned to the given fields.

    Spark prunes unused nested fields automatically, unless a job distinguishes null answers from answers whose
    fields are all null.
    """
    pruned_answers = StructField(
        ANSWERS_FIELD,
        ArrayType(StructType([ANSWER_SCHEMA[name] for name in answer_fields])),
    )
    fields = [
        pruned_answers if field.name == ANSWERS_FIELD else field
        for field in RESPONSES.body
    ]
    return replace(RESPONSES, body=StructType(fields))
