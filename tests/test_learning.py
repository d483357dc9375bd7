"""Tests for the ML jobs, using synthetic answers with known structure and held-out rows of the sample export."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pollferry.plans.learning.missing_labels import (
    learn_missing_sentiment,
    learn_missing_user_type,
)
from pollferry.plans.learning.opinion_groups import learn_opinion_groups
from pollferry.plans.learning.text_statistics import rebuild_question_text_stats
from pollferry.plans.learning.topics import learn_answer_topics
from tests.awkward import EdgeCaseExport
from tests.support import (
    MARCH_2019_EPOCH_SECONDS,
    append_parquet_file,
    analysis,
    answer,
    make_object_id,
    question,
    response,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_parquet_export,
)

ML_JOBS = [
    learn_missing_sentiment,
    learn_missing_user_type,
    learn_opinion_groups,
    learn_answer_topics,
    rebuild_question_text_stats,
]


def english(text: str, label: str | None = None, number: str = "1") -> dict:
    return answer(number, text, source_language="en", main_sentiment_en={"type": label})


def held_out(df) -> list[dict]:
    return [row for row in collect_dicts(df) if row["split"] == "test"]


def accuracy_gain_over_baseline(rows: list[dict]) -> float:
    num_correct = sum(row["predicted"] == row["label"] for row in rows)
    return (num_correct - max(Counter(row["label"] for row in rows).values())) / len(
        rows
    )


@pytest.mark.parametrize("learner", ML_JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, learner):
    assert learner(spark, write_parquet_export(tmp_path)).collect() == []


@pytest.mark.parametrize("learner", ML_JOBS)
@pytest.mark.usefixtures("as_if_large")
def test_edge_case_input_produces_unique_row_keys(spark, tmp_path, learner):
    result_df = learner(
        spark, write_parquet_export(tmp_path, **EdgeCaseExport(8).tables())
    )
    row_keys = collect_sorted_tuples(
        result_df, *{"_id", "feedback_id", "answer_pos"}.intersection(result_df.columns)
    )
    assert len(row_keys) == len(set(row_keys)) > 0


class TestSentiment:
    def test_beats_majority_class_baseline_on_test_split(self, spark, data_dir):
        assert (
            accuracy_gain_over_baseline(
                held_out(learn_missing_sentiment(spark, str(data_dir / "sf0.01")))
            )
            >= 0.15
        )

    def test_fits_on_training_split_only(self, spark, tmp_path):
        train = [
            response(
                3,
                answers=[
                    english("a splendid plan", "positive"),
                    english("an awful plan", "negative"),
                ],
            )
        ]
        mislabelled_holdout = [
            response(serial, answers=[english("splendid", "neutral")] * 5)
            for serial in (0, 1, 2)
        ]
        translated = answer(
            "1", "affreux", source_language="fr", translated_answer="Awful!"
        )
        untranslated = answer(
            "1", "affreux", source_language="fr", translated_answer=" "
        )
        unlabelled = [
            response(
                4,
                answers=[
                    None,
                    english("Splendid.", "Positive"),
                    translated,
                    untranslated,
                ],
            )
        ]
        result_df = learn_missing_sentiment(
            spark,
            write_parquet_export(
                tmp_path, responses=train + mislabelled_holdout + unlabelled * 2
            ),
        )
        assert set(
            collect_sorted_tuples(result_df.filter("split = 'test'"), "predicted")
        ) == {("positive",)}
        imputed_labels = collect_sorted_tuples(
            result_df.filter("split = 'unlabelled'"), "answer_pos", "predicted"
        )
        assert imputed_labels == [(2, "positive"), (3, "negative")]

    @pytest.mark.parametrize(("serial", "expected"), [(0, None), (3, "neutral")])
    def test_handles_empty_or_single_class_training_set(
        self, spark, tmp_path, serial, expected
    ):
        answers = [english("?", "neutral"), english("word")]
        source = write_parquet_export(
            tmp_path, responses=[response(serial, answers=answers)]
        )
        assert (
            collect_sorted_tuples(learn_missing_sentiment(spark, source), "predicted")
            == [(expected,)] * 2
        )


class TestUserType:
    def test_beats_majority_class_baseline_with_calibrated_confidence(
        self, spark, data_dir
    ):
        rows = held_out(learn_missing_user_type(spark, str(data_dir / "sf0.01")))
        assert accuracy_gain_over_baseline(rows) >= 0.05
        accuracy = np.mean([row["predicted"] == row["label"] for row in rows])
        assert np.mean([row["confidence"] for row in rows]) == pytest.approx(
            accuracy, abs=0.08
        )

    def test_prediction_ignores_own_label_name_and_email(self, spark, tmp_path):
        train = [
            response(serial, ind_type="COMPANY", companySize="LARGE", name="Ada")
            for serial in (3, 4, 5)
        ]
        train += [
            response(serial, ind_type="CITIZEN", name="Bo", email="bo@example.org")
            for serial in (6, 7, 8)
        ]
        eval_rows = [
            response(
                0,
                ind_type="NGO",
                companySize="LARGE",
                name="Bo",
                email="bo@example.org",
            ),
            response(9, companySize="LARGE"),
            {"_id": make_object_id(10)},
        ]
        result_df = learn_missing_user_type(
            spark, write_parquet_export(tmp_path, responses=train + eval_rows)
        )
        predictions = {
            row.feedback_id: (row.predicted, row.confidence)
            for row in result_df.collect()
        }
        assert (
            predictions[make_object_id(0)]
            == predictions[make_object_id(9)]
            == predictions[make_object_id(3)]
        )
        assert [predictions[make_object_id(serial)][0] for serial in (9, 10)] == [
            "COMPANY",
            "CITIZEN",
        ]

    def test_confidence_matches_class_prior_without_informative_features(
        self, spark, tmp_path
    ):
        labels = ["CITIZEN"] * 3 + ["NGO"] * 2 + list("ABCDE")
        responses = [
            response(serial, ind_type=label) for serial, label in enumerate(labels, 3)
        ]
        result_df = learn_missing_user_type(
            spark, write_parquet_export(tmp_path, responses=responses)
        )
        assert (
            collect_sorted_tuples(result_df, "predicted", "confidence")
            == [("CITIZEN", pytest.approx(0.3, abs=0.02))] * 10
        )

    def test_predicts_every_class_with_high_cardinality_labels(self, spark, tmp_path):
        labels = [f"TYPE_{i}" for i in range(130)]
        responses = [
            response(16 * i + 3, ind_type=label, companySize=label)
            for i, label in enumerate(labels)
        ]
        responses += [
            response(16 * i + 4, companySize=label) for i, label in enumerate(labels)
        ]
        result_df = learn_missing_user_type(
            spark, write_parquet_export(tmp_path, responses=responses)
        )
        predictions = collect_sorted_tuples(
            result_df.filter("split = 'unlabelled'"), "feedback_id", "predicted"
        )
        assert [label for _, label in predictions] == labels


class TestOpinionGroups:
    CHOICES = """
        SELECT a._id, list(DISTINCT [q.question_number, lower(trim(answer.answer_text, ' '))]) AS choices
        FROM (SELECT *, unnest(questions_answers_list) AS answer FROM user_total_answers) a
        JOIN (
            SELECT DISTINCT ON (public_consultation_id, question_number) * FROM public_consultations ORDER BY _id DESC
        ) q ON q.public_consultation_id = a.public_consultation_id AND q.question_number = answer.question_number
        WHERE q.is_open IS DISTINCT FROM 'true' AND trim(answer.answer_text, ' ') <> ''
        GROUP BY a._id, a.public_consultation_id
        QUALIFY count(*) OVER (PARTITION BY a.public_consultation_id) >= 10
    """

    @staticmethod
    def distances_to_mean(choice_sets: list[frozenset]) -> np.ndarray:
        features = frozenset().union(*choice_sets)
        vectors = np.array(
            [[feature in choices for feature in features] for choices in choice_sets],
            dtype=float,
        )
        return ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)

    def test_distances_are_exact_and_beat_single_cluster_baseline(
        self, spark, data_dir
    ):
        source = str(data_dir / "sf0.01")
        choice_rows = run_sql(self.CHOICES, source).to_pylist()
        choices_by_id = {
            row["_id"]: frozenset(map(tuple, row["choices"])) for row in choice_rows
        }
        rows = learn_opinion_groups(spark, source).collect()
        assert sorted((row.feedback_id, row.choices) for row in rows) == sorted(
            zip(choices_by_id, map(len, choices_by_id.values()))
        )

        choices_by_consultation = defaultdict(list)
        clusters = defaultdict(list)
        clusters_by_pattern = defaultdict(set)
        for row in rows:
            choices_by_consultation[row.consultation_key].append(
                choices_by_id[row.feedback_id]
            )
            clusters[row.consultation_key, row.camp].append(row)
            clusters_by_pattern[
                row.consultation_key, choices_by_id[row.feedback_id]
            ].add(row.camp)
        assert {cluster_id for _, cluster_id in clusters} == {1, 2, 3}
        assert all(
            len(cluster_ids) == 1 for cluster_ids in clusters_by_pattern.values()
        )
        for members in clusters.values():
            expected = self.distances_to_mean(
                [choices_by_id[row.feedback_id] for row in members]
            )
            assert [row.squared_distance for row in members] == pytest.approx(expected)
        baseline_inertia = sum(
            self.distances_to_mean(choice_sets).sum()
            for choice_sets in choices_by_consultation.values()
        )
        assert sum(row.squared_distance for row in rows) <= 0.67 * baseline_inertia

    def test_recovers_known_clusters_and_skips_small_consultations(
        self, spark, tmp_path
    ):
        def make_response(serial: int, key: str, stance: str) -> dict:
            answers = [
                answer("1", stance),
                answer("2", f" {stance.upper()}"),
                answer("3", str(serial)),
            ]
            return response(serial, key, answers)

        responses = [
            make_response(serial, "k", "yes" if serial < 7 else "no")
            for serial in range(10)
        ]
        responses += [
            make_response(serial, "small", "yes") for serial in range(20, 29)
        ] * 2
        questions = [
            question(0, "1", is_open="false"),
            question(1, "2", is_open=None),
            question(2, "3", is_open="false"),
            question(3, "3", is_open="true"),
            question(4, "1", "small", is_open="false"),
        ]
        result_df = learn_opinion_groups(
            spark,
            write_parquet_export(tmp_path, responses=responses, questions=questions),
        )
        cluster_sizes = Counter(
            collect_sorted_tuples(
                result_df, "consultation_key", "choices", "camp", "squared_distance"
            )
        )
        assert cluster_sizes == {("k", 2, 1, 0.0): 7, ("k", 2, 2, 0.0): 3}


class TestTopics:
    THEMES = (
        "river water fish lake flood shore boat dam".split(),
        "train rail ticket station track fare tram route".split(),
        "school pupil teacher lesson exam class book study".split(),
    )

    def test_recovers_known_topics_and_their_terms(self, spark, tmp_path):
        rng = random.Random(1)
        terms_by_id = {
            make_object_id(serial): self.THEMES[serial % 3] for serial in range(150)
        }
        responses = [
            response(
                serial,
                answers=[english("The proposal " + " ".join(rng.choices(terms, k=12)))],
            )
            for serial, terms in enumerate(terms_by_id.values())
        ]
        rows = learn_answer_topics(
            spark, write_parquet_export(tmp_path, responses=responses), topics=3
        ).collect()
        assert len(rows) == len(terms_by_id)
        assert all(
            set(row.topic_terms) == set(terms_by_id[row.feedback_id]) for row in rows
        )
        assert {row.topic for row in rows} == {1, 2, 3}

    @pytest.mark.parametrize("others", [[], ["river water", "a zebra"]])
    def test_answer_without_content_words_has_no_topic(self, spark, tmp_path, others):
        source = write_parquet_export(
            tmp_path,
            responses=[response(1, answers=list(map(english, ["it is so", *others])))],
        )
        rows = {
            row.answer_pos: row for row in learn_answer_topics(spark, source).collect()
        }
        assert (rows[1].topic, rows[1].topic_share, rows[1].topic_terms) == (
            None,
            None,
            None,
        )
        assert [row.topic is not None for row in rows.values()].count(True) == len(
            others
        )

    def test_assigns_topic_to_every_answer_with_large_vocabulary(self, spark, tmp_path):
        texts = [
            " ".join(f"word{i}" for i in range(start, start + 100))
            for start in range(0, 21_000, 100)
        ]
        responses = [
            response(serial, answers=[english(text)] * 2)
            for serial, text in enumerate(texts)
        ]
        topics_df = learn_answer_topics(
            spark, write_parquet_export(tmp_path, responses=responses), updates=2
        )
        assert topics_df.dropna(subset="topic").count() == 420


class TestTextStatistics:
    @pytest.fixture
    def source(self, tmp_path) -> str:
        texts = [
            "We support clean rivers and fair policies. Thanks anyway. The Water Council must protect every river.",
            "Perhaps it rains. One river policy is essential for Elm Valley.\n"
            "We urge the Water Council to keep rivers.",
        ]
        submitted_at = MARCH_2019_EPOCH_SECONDS + 60
        responses = [
            response(serial, answers=[english(text)], second=submitted_at)
            for serial, text in enumerate(texts)
        ]
        responses.append(
            response(
                5,
                answers=[english("Too late", number=number) for number in "245"],
                second=submitted_at,
            )
        )
        return write_parquet_export(
            tmp_path,
            responses=responses * 2,
            questions=[
                question(serial, str(serial), is_open=str(serial < 5).lower())
                for serial in range(1, 6)
            ],
            statistics=[
                analysis(
                    1,
                    "2",
                    main_entities_en=[{"type": "Organization", "text": "Town Council"}],
                ),
                analysis(2, "4", second=submitted_at),
            ],
        )

    def test_rebuilds_missing_and_outdated_statistics(self, spark, source):
        rows = {
            row["question_number"]: row
            for row in collect_dicts(rebuild_question_text_stats(spark, source))
        }
        reasons = {number: row["reason"] for number, row in rows.items()}
        assert reasons == {"1": "missing", "2": "outdated", "3": "missing"}
        assert list(rows["3"]["total_answers"].values()) == [[], [], []]
        carried_over_entities = rows["2"]["total_answers"]["main_entities_en"]
        assert [
            (entity["text"], entity["carried_over"]) for entity in carried_over_entities
        ] == [("Town Council", True)]

        summary, keywords, entities = rows["1"]["total_answers"].values()
        assert set(summary) < {
            "We support clean rivers and fair policies.",
            "The Water Council must protect every river.",
            "One river policy is essential for Elm Valley.",
            "We urge the Water Council to keep rivers.",
        }
        assert len(summary) == 3
        assert [tuple(keyword.values()) for keyword in keywords[:4]] == [
            (4, "river"),
            (2, "council"),
            (2, "policy"),
            (2, "water"),
        ]
        assert entities == [
            {
                "score": 1.0,
                "type": "Organization",
                "text": "Water Council",
                "carried_over": False,
            },
            {"score": 0.5, "type": None, "text": "Elm Valley", "carried_over": False},
        ]

    def test_existing_entities_are_matched_case_insensitively_and_rescored(
        self, spark, tmp_path
    ):
        existing_entities = [
            {"score": 0.1, "type": "Place", "text": name}
            for name in ("Elm Valley", "Oak", "Ash Hill")
        ]
        texts = [
            "the elm valley needs policies, say children of the ELM VALLEY",
            "news of an oak near oakham",
        ]
        source = write_parquet_export(
            tmp_path,
            responses=[
                response(
                    1,
                    answers=list(map(english, texts)),
                    second=MARCH_2019_EPOCH_SECONDS + 60,
                )
            ],
            questions=[question(1, "1")],
            statistics=[analysis(1, "1", main_entities_en=existing_entities)],
        )
        (row,) = collect_dicts(rebuild_question_text_stats(spark, source))
        _, keywords, entities = row["total_answers"].values()
        actual = [tuple(entity.values()) for entity in entities]
        assert actual == [
            (1.0, "Place", "Elm Valley", False),
            (0.5, "Place", "Oak", False),
        ]
        assert {"policy", "child", "news", "need"} <= {
            keyword["lemmatized"] for keyword in keywords
        }

    def test_rerun_returns_no_rows_after_appending_rebuilt_statistics(
        self, spark, source
    ):
        append_parquet_file(
            source,
            "statistics",
            collect_dicts(rebuild_question_text_stats(spark, source)),
        )
        assert rebuild_question_text_stats(spark, source).collect() == []
