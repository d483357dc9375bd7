"""Readers and writers for a source database export, the input folder of every job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pollferry.functions.json_text import (
    CORRUPT_LINE,
    is_json_object,
    parse_leniently,
    parse_members,
)
from pollferry.operators.selection import union_by_name
from pollferry.schemas import (
    CHANGES_TABLE,
    COLLECTIONS,
    CORES,
    EXPORT_LINES_SCHEMA,
    LINES_TABLE,
    QUESTIONS,
    RESPONSE_CHANGES_SCHEMA,
    RESPONSES,
    STATISTICS,
    TEXT,
    Collection,
    struct_type,
)
from pollferry.sources.formats import read_parquet, write_json
from pollferry.sources.lines import number_lines, read_lines
from pollferry.sources.storage import child, escape_glob, exists

# Path templates for a collection's JSON: the raw export, slice output and validation output, respectively.
JSON_LAYOUTS = ("{}.json", "{}", "collection_name={}")

# Approximate micro-batch size per core, so a crash while processing a backlog loses minutes of work rather than days.
BATCH_BYTES_PER_CORE = 2**30

# By default, file streams ignore files over a week older than the latest one, which can skip restored or copied files.
MAX_FILE_AGE = "36500d"


def unwrap_id(documents: DataFrame) -> DataFrame:
    """Convert ``_id`` from its Extended JSON form, ``{"$oid": ...}``, to a string."""
    return documents.withColumn("_id", F.col("_id")["$oid"])


def parse_documents(
    lines: DataFrame, collection: Collection, *passthrough_cols: str
) -> DataFrame:
    """Parse lines that contain one well-formed JSON object, returning ``passthrough_cols`` and then the typed fields.

    All export JSON is parsed here. Only lines with a type mismatch fall back to lenient parsing.
    """
    text = F.col("line_text")
    schema = collection.json_schema
    parsed = F.col("parsed")
    parse_schema = StructType([*schema, StructField(CORRUPT_LINE, TEXT)])
    valid_lines = lines.filter(is_json_object(text)).withColumn(
        "parsed", parse_members(text, parse_schema)
    )
    well_typed = F.when(parsed[CORRUPT_LINE].isNull(), parsed.dropFields(CORRUPT_LINE))
    document = well_typed.otherwise(parse_leniently(text, schema))
    # Use a generator: Spark would inline a plain expression into every downstream filter, repeating the parse.
    return unwrap_id(
        valid_lines.select(*passthrough_cols, F.inline_outer(F.array(document)))
    )


def write_documents(
    documents: DataFrame,
    path: str,
    *,
    replace: bool = False,
    files: int | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Write documents in the export's JSON format, with ids wrapped in ``$oid``, and read them back."""
    wrapped = documents.withColumn("_id", F.struct(F.col("_id").alias("$oid")))
    return unwrap_id(
        write_json(wrapped, path, replace=replace, files=files, keep_nulls=keep_nulls)
    )


@dataclass(frozen=True)
class Export:
    """Reader for a folder that stores each collection as ``<name>.parquet`` or as line-delimited JSON.

    Both formats yield the same columns. Malformed JSON lines are skipped; ``quarantine_export_lines`` lists them.
    The change log is the table ``response_changes.parquet``.
    """

    spark: SparkSession
    root: str

    @property
    def cores(self) -> DataFrame:
        """One row per exported consultation document."""
        return self.read(CORES)

    @property
    def responses(self) -> DataFrame:
        """One row per exported response, with its respondent and its array of answers."""
        return self.read(RESPONSES)

    @property
    def questions(self) -> DataFrame:
        """One row per exported question document."""
        return self.read(QUESTIONS)

    @property
    def statistics(self) -> DataFrame:
        """One row per exported text analysis of an open-ended question."""
        return self.read(STATISTICS)

    @property
    def changes(self) -> DataFrame:
        """One row per exported entry in the response change log."""
        return read_parquet(
            self.spark, self.table_path(CHANGES_TABLE), RESPONSE_CHANGES_SCHEMA
        )

    def table_path(self, name: str) -> str:
        """Return the path of the Parquet table ``name``."""
        return child(self.root, f"{name}.parquet")

    def has_table(self, name: str) -> bool:
        """Return whether the export contains the Parquet table ``name``."""
        return exists(self.spark, self.table_path(name))

    def read(self, collection: Collection) -> DataFrame:
        """Read a collection's documents using its declared schema."""
        if self.has_table(collection.name):
            return read_parquet(
                self.spark, self.table_path(collection.name), collection.schema
            )
        return parse_documents(self.file_lines(collection), collection)

    def lines(
        self, collection: Collection | None = None, numbered: bool = True
    ) -> DataFrame:
        """Read the raw lines of one or all collections, with their collection and file names.

        Reads ``export_lines.parquet`` if it exists, otherwise the JSON files. Assigning a ``line_id`` to lines
        from JSON files requires materializing them; pass ``numbered=False`` to skip this if no ids are needed.
        """
        if self.has_table(LINES_TABLE):
            table = read_parquet(
                self.spark, self.table_path(LINES_TABLE), EXPORT_LINES_SCHEMA
            )
            return (
                table
                if collection is None
                else table.filter(F.col("collection_name") == collection.name)
            )
        lines = union_by_name(
            map(self.file_lines, COLLECTIONS if collection is None else [collection])
        )
        return number_lines(lines) if numbered else lines

    def file_lines(self, collection: Collection) -> DataFrame:
        """Read the raw lines of a collection's JSON files."""
        lines = read_lines(self.spark, self._json(collection))
        return lines.select(F.lit(collection.name).alias("collection_name"), "*")

    def stream_responses(
        self, files_per_batch: int | None = None, read_as: Collection = RESPONSES
    ) -> DataFrame:
        """Read responses as a file stream, using the schema of ``read_as`` (all fields by default)."""
        if self.has_table(read_as.name):
            return self._stream(
                self.table_path(read_as.name),
                "parquet",
                read_as.schema,
                files_per_batch,
            )
        lines = self._stream(
            self._json(read_as), "text", struct_type(line_text=TEXT), files_per_batch
        )
        return parse_documents(lines, read_as)

    def stream_changes(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the change log as a file stream."""
        return self._stream(
            self.table_path(CHANGES_TABLE),
            "parquet",
            RESPONSE_CHANGES_SCHEMA,
            files_per_batch,
        )

    def stream_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table of raw lines as a file stream."""
        return self._stream(
            self.table_path(LINES_TABLE),
            "parquet",
            EXPORT_LINES_SCHEMA,
            files_per_batch,
        )

    def _json(self, collection: Collection) -> str:
        for layout in JSON_LAYOUTS:
            path = child(self.root, layout.format(collection.name))
            if exists(self.spark, path):
                return path
        raise FileNotFoundError(f"{self.root} holds no collection {collection.name}.")

    def _stream(
        self,
        path: str,
        file_format: str,
        schema: StructType,
        files_per_batch: int | None,
    ) -> DataFrame:
        if not exists(self.spark, path):
            raise FileNotFoundError(f"There is nothing to stream at {path}.")
        reader = self.spark.readStream.format(file_format).schema(schema)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
        if files_per_batch is None:
            num_cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option(
                "maxBytesPerTrigger", num_cores * BATCH_BYTES_PER_CORE
            )
        else:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        folder, name = escape_glob(path).rsplit("/", 1)
        return reader.load(f"{folder}/{{{name}}}")
