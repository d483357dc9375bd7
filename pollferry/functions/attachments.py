"""Attachment paths in the target store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target path layout: ROOT + consultation key + CONSULTATION_SUBPATH_TEMPLATE + file name.
ROOT = "attachments/"
CONSULTATION_SUBPATH_TEMPLATE = "/999999/{folder}/no-feedback-id/"

# Maps each path field in the target store to the folder for that version of the file.
FOLDERS = {
    "originalFilePath": "UploadedFiles",
    "extractedFilePath": "ExtractedFiles",
    "englishTextFilePath": "TranslatedFiles",
}


def attachment_path(
    consultation_key: Column | str,
    file_name: Column | str,
    field: str = "originalFilePath",
) -> Column:
    """Build the target path for one version of a file, aliased as ``field``. Null if the key or file name is null."""
    subpath = CONSULTATION_SUBPATH_TEMPLATE.format(folder=FOLDERS[field])
    return F.concat(F.lit(ROOT), consultation_key, F.lit(subpath), file_name).alias(
        field
    )


def attachment_paths(
    consultation_key: Column | str, file_name: Column | str
) -> list[Column]:
    """Build the target paths for the original upload, its extracted text and the English translation."""
    return [attachment_path(consultation_key, file_name, field) for field in FOLDERS]
