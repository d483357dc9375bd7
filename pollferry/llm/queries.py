"""Queries that run each operator with its production settings on a full table in a corpus directory.

The directory contains Parquet tables: ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Queries that can be expressed in SQL are followed by
their DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollferry.llm.decontamination import LeakSearch
from pollferry.llm.exact_dedup import find_exact_duplicates
from pollferry.llm.jaccard_join import JaccardJoin
from pollferry.llm.licences import (
    fit_licence_model,
    build_notice_examples,
    scan_licences,
)
from pollferry.llm.line_dedup import dedup_lines
from pollferry.llm.mixing import Curriculum, Schedule
from pollferry.llm.pii import find_personal_data, fit_tagger, build_pattern_examples
from pollferry.llm.pii_patterns import KINDS
from pollferry.llm.quality import (
    Ranker,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from pollferry.llm.rows import ROW_KEY_COLUMN
from pollferry.llm.toxicity import learn_lexicon, score_toxicity
from pollferry.llm.training import in_fold
from pollferry.llm.warc import read_archives, write_archives
from pollferry.sources.storage import child, escape_glob, new_scratch_path

DEDUP_KEEP_POLICY = "largest"
NEAR_DUPLICATE_JOIN = JaccardJoin(width=5, percent=80)
LEAK_SEARCH = LeakSearch()
# Average source weights cycle through 3, 1 and 2: the first decreases, the second increases and the third peaks midway.
CURRICULUM = Curriculum(
    Schedule.cycling([(4, 3, 2), (0.5, 1, 1.5), (1, 3, 1)]), volume=1.5, max_epochs=2
)

# (number of folds, index of the fold held out from training)
_TOXICITY_FOLD, _QUALITY_FOLD = (5, 0), (4, 2)
_TOXIC_SCORE, _GOOD_SCORE = 0.5, 0.7


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(escape_glob(child(corpus, f"{name}.parquet")))


def line_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines whose edit distance to an earlier line is at most 5% of their length or 2, whichever is larger."""
    return dedup_lines(read_table(spark, corpus, "documents"))


def toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels that are not ``held_out``."""
    documents = read_table(spark, corpus, "documents")
    held_out = in_fold(*_TOXICITY_FOLD)
    lexicon = learn_lexicon(
        documents, _training_labels(spark, corpus, "toxic", held_out)
    )
    return _predictions(score_toxicity(documents, lexicon), held_out, _TOXIC_SCORE)


def licence_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    documents = read_table(spark, corpus, "documents")
    return scan_licences(documents, fit_licence_model(build_notice_examples(documents)))


def decontamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    return LEAK_SEARCH.report(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )


def exact_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(
        read_table(spark, corpus, "documents"), DEDUP_KEEP_POLICY
    ).drop(ROW_KEY_COLUMN)


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def jaccard_join(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return NEAR_DUPLICATE_JOIN.components(read_table(spark, corpus, "documents")).drop(
        ROW_KEY_COLUMN, "kept"
    )


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(
        list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' '))
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""


def personal_data(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-document counts and a digest of the pattern-matched PII spans, plus all spans as a string."""
    documents = read_table(spark, corpus, "documents")
    detections = find_personal_data(
        documents, fit_tagger(build_pattern_examples(documents))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Write the pages to WARC archives and read the records back. A record that fails verification raises an error."""
    archive_dir = new_scratch_path(spark)
    write_archives(read_table(spark, corpus, "pages"), archive_dir, min_revisit_bytes=0)
    verification_error = F.raise_error(
        F.concat_ws(" ", "problem", F.lit("in"), "archive", F.lit("at"), "offset")
    )
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.when(F.col("problem").isNull(), F.col("record_type"))
        .otherwise(verification_error)
        .alias("record_type"),
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""


def source_mixing(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document and their positions in training order."""
    plan = CURRICULUM.plan(read_table(spark, corpus, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.col("draws.position").alias("positions"),
    )


def quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality with a ranker trained on the labels that are not ``held_out``."""
    documents = read_table(spark, corpus, "documents")
    scored = score_quality(
        documents, fit_quality_ranker(spark, corpus), pass_score=_GOOD_SCORE
    )
    return _predictions(scored, in_fold(*_QUALITY_FOLD), _GOOD_SCORE)


def fit_quality_ranker(spark: SparkSession, corpus: str) -> Ranker:
    """Fit a ranker on the corpus's labelled documents, excluding the held-out fold."""
    labels = _training_labels(spark, corpus, "quality", in_fold(*_QUALITY_FOLD))
    return fit_ranker(
        read_table(spark, corpus, "documents"), preferences_from_labels(labels)
    )


def _training_labels(
    spark: SparkSession, corpus: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, corpus, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
