"""Job registry, keyed by name. Each job takes a SparkSession and an export path, and returns a DataFrame."""

from pollferry.plans.audits.fanout import (
    approx_hot_consultations,
    join_fanout_forecast,
    lost_response_audit,
)
from pollferry.plans.audits.keys import (
    orphan_references,
    question_set_coverage,
    repeated_natural_keys,
)
from pollferry.plans.audits.periods import (
    consultation_dates_typed,
    out_of_period_responses,
)
from pollferry.plans.audits.profiles import (
    approx_answer_size_quantiles,
    approx_distinct_respondents,
    country_payload_audit,
    response_field_profile,
)
from pollferry.plans.audits.questionnaires import (
    answers_without_parent,
    reworded_question_responses,
)
from pollferry.plans.audits.totals import (
    collection_counts,
    feedback_total_reconciliation,
    response_link_counts,
)
from pollferry.plans.changes.cores import upsert_cores_from_export
from pollferry.plans.changes.responses import (
    merge_response_changes,
    refresh_users_after_changes,
)
from pollferry.plans.documents.analytics import question_analytics_documents
from pollferry.plans.documents.attachments import (
    attachment_copy_manifest,
    attachment_path_collisions,
)
from pollferry.plans.documents.consultations import consultation_documents
from pollferry.plans.documents.delivery import response_load_batches, review_sample
from pollferry.plans.documents.feedbacks import feedback_documents
from pollferry.plans.documents.keyed import (
    keyed_analytics,
    keyed_consultations,
    keyed_feedbacks,
)
from pollferry.plans.documents.users import user_documents
from pollferry.plans.exports.discovery import infer_export_schema
from pollferry.plans.exports.loading import (
    load_export_cores,
    load_export_question_stats,
    load_export_questions,
    load_export_responses,
)
from pollferry.plans.exports.quarantine import quarantine_export_lines
from pollferry.plans.exports.repair import repair_export
from pollferry.plans.exports.storing import response_json_round_trip, write_answer_table
from pollferry.plans.learning.missing_labels import (
    learn_missing_sentiment,
    learn_missing_user_type,
)
from pollferry.plans.learning.opinion_groups import learn_opinion_groups
from pollferry.plans.learning.text_statistics import rebuild_question_text_stats
from pollferry.plans.learning.topics import learn_answer_topics
from pollferry.plans.migrations.analytics import migrate_analytics
from pollferry.plans.migrations.consultations import migrate_consultations
from pollferry.plans.migrations.feedbacks import migrate_feedbacks, staged_feedback_join
from pollferry.plans.migrations.link_groups import (
    consultation_link_groups,
    linked_question_groups,
)
from pollferry.plans.migrations.restart import migrate_all_with_restart
from pollferry.plans.migrations.slicing import extract_consultation_slice
from pollferry.plans.migrations.users import migrate_users, migrate_users_from_export
from pollferry.plans.reports.free_text import campaign_answers, translation_backlog
from pollferry.plans.reports.geography import geo_responses_by_country
from pollferry.plans.reports.keywords import (
    consultation_top_keywords,
    entity_index,
    keyword_mentions,
)
from pollferry.plans.reports.links import question_link_closure
from pollferry.plans.reports.owners import owner_portfolio
from pollferry.plans.reports.questions import (
    closed_answer_distribution,
    closed_answers_by_user_type,
    question_response_rates,
)
from pollferry.plans.reports.sentiment import sentiment_by_stakeholder
from pollferry.plans.respondents.identity import (
    respondent_identity_groups,
    response_case_ids,
)
from pollferry.plans.respondents.resubmissions import superseded_submissions
from pollferry.streaming.activity import (
    stream_daily_responses,
    stream_submission_bursts,
)
from pollferry.streaming.feedbacks import stream_feedbacks
from pollferry.streaming.routing import stream_export_routing
from pollferry.streaming.totals import stream_live_response_totals

JOBS = {
    job.__name__: job
    for job in (
        migrate_analytics,
        migrate_consultations,
        migrate_feedbacks,
        staged_feedback_join,
        consultation_link_groups,
        linked_question_groups,
        migrate_all_with_restart,
        extract_consultation_slice,
        migrate_users,
        migrate_users_from_export,
        infer_export_schema,
        load_export_cores,
        load_export_responses,
        load_export_questions,
        load_export_question_stats,
        quarantine_export_lines,
        repair_export,
        response_json_round_trip,
        write_answer_table,
        question_analytics_documents,
        attachment_copy_manifest,
        attachment_path_collisions,
        consultation_documents,
        response_load_batches,
        review_sample,
        feedback_documents,
        keyed_consultations,
        keyed_feedbacks,
        keyed_analytics,
        user_documents,
        upsert_cores_from_export,
        merge_response_changes,
        refresh_users_after_changes,
        join_fanout_forecast,
        lost_response_audit,
        approx_hot_consultations,
        orphan_references,
        repeated_natural_keys,
        question_set_coverage,
        answers_without_parent,
        reworded_question_responses,
        consultation_dates_typed,
        out_of_period_responses,
        response_field_profile,
        country_payload_audit,
        approx_answer_size_quantiles,
        approx_distinct_respondents,
        collection_counts,
        feedback_total_reconciliation,
        response_link_counts,
        response_case_ids,
        respondent_identity_groups,
        superseded_submissions,
        campaign_answers,
        translation_backlog,
        geo_responses_by_country,
        consultation_top_keywords,
        entity_index,
        keyword_mentions,
        question_link_closure,
        owner_portfolio,
        closed_answer_distribution,
        closed_answers_by_user_type,
        question_response_rates,
        sentiment_by_stakeholder,
        learn_missing_sentiment,
        learn_missing_user_type,
        learn_opinion_groups,
        rebuild_question_text_stats,
        learn_answer_topics,
        stream_daily_responses,
        stream_submission_bursts,
        stream_feedbacks,
        stream_export_routing,
        stream_live_response_totals,
    )
}
