"""Profile image uploads: acceptance by extension, type and size; stored paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Image kinds accepted: the extension and the declared MIME type must each
# contain one of these (an unanchored match).
IMAGE_KINDS = "jpeg|jpg|png|gif|webp"
MAX_IMAGE_BYTES = 5 * 1024 * 1024
UPLOAD_FOLDER = "uploads/profiles/"


def scan_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """path, length and modification time of the files below ``folder``.

    Uses the binaryFile source without its content column, so files are
    listed and sized but never read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )


def image_manifest(uploads: DataFrame, max_bytes: int = MAX_IMAGE_BYTES) -> DataFrame:
    """Accept or refuse uploads (upload_id, original_name, mime_type, length).

    The lower-cased extension of the original name and the MIME type must
    both contain an accepted image kind, and a known length must be at most
    ``max_bytes``.  Accepted uploads get ``uploads/profiles/<upload_id><.ext>``.
    """
    ext = F.lower(F.regexp_extract("original_name", r"(\.[^./\\]*)$", 1))
    ext_ok = ext.rlike(IMAGE_KINDS)
    mime_ok = F.coalesce(F.lower("mime_type").rlike(IMAGE_KINDS), F.lit(False))
    size_ok = F.col("length").isNull() | (F.col("length") <= max_bytes)
    reason = (
        F.when(~ext_ok | ~mime_ok, F.lit("not_an_image"))
        .when(~size_ok, F.lit("too_large"))
    )
    return uploads.select(
        "upload_id",
        "original_name",
        "mime_type",
        "length",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.concat(F.lit(UPLOAD_FOLDER), F.col("upload_id").cast("string"), ext)).alias(
            "stored_path"
        ),
    )
