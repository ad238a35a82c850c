"""Raw review TSV input: lines to the typed 15-column review table.

Incoming review files are tab-separated, unquoted, with a header line.  The
normalized raw form is a table of lines ``(file_name, line_no, line)``; the
typed form has the 15 review columns.  Parsing rules:

* one trailing carriage return is removed from every line;
* empty lines and every line equal to line 1 of its own file (the header,
  which some files repeat mid-file) are dropped;
* fields split at tabs, with no quoting: a lone ``"`` in a title is text;
* missing and empty fields are NULL; text is otherwise kept exactly;
* integer columns accept a trimmed, optionally signed base-10 integer, and
  the date column ``yyyy-MM-dd``; anything else is NULL;
* a line with other than 15 fields, or with a non-empty numeric or date field
  that does not parse, is still returned and gets a ``quarantine_reason``.

All of it is column expressions over the lines, plus one join that attaches
each file's header; the header side (one row per file) is broadcast only
after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plaudit.functions.parse import empty_to_null, parse_date, parse_integer
from plaudit.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, broadcast_if_small

# The 15-column review layout, in file order, with the type each column takes.
REVIEW_LAYOUT = (
    ("marketplace", "string"),
    ("customer_id", "bigint"),
    ("review_id", "string"),
    ("product_id", "string"),
    ("product_parent", "bigint"),
    ("product_title", "string"),
    ("product_category", "string"),
    ("star_rating", "int"),
    ("helpful_votes", "int"),
    ("total_votes", "int"),
    ("vine", "string"),
    ("verified_purchase", "string"),
    ("review_headline", "string"),
    ("review_body", "string"),
    ("review_date", "date"),
)
REVIEW_COLUMNS = tuple(name for name, _ in REVIEW_LAYOUT)
FIELD_COUNT = len(REVIEW_LAYOUT)
HEADER_LINE = "\t".join(REVIEW_COLUMNS)

_SPARK_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
}
REVIEW_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[t], True) for name, t in REVIEW_LAYOUT]
)


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, r"\r\z", "")


def _typed_field(raw: Column, data_type: str) -> Column:
    if data_type == "string":
        return empty_to_null(raw)
    if data_type == "date":
        return parse_date(raw)
    return parse_integer(raw, data_type)


def _bad_value(raw: Column, typed: Column) -> Column:
    return raw.isNotNull() & (raw != "") & typed.isNull()


def type_review_fields(fields: Column) -> dict[str, Column]:
    """Typed review columns from an array of raw text fields."""
    return {
        name: _typed_field(F.get(fields, i), t) for i, (name, t) in enumerate(REVIEW_LAYOUT)
    }


def quarantine_reason(fields: Column) -> Column:
    """Why a split line is malformed, or NULL when it is well formed."""
    count = F.size(fields)
    reasons = [
        F.when(
            count != FIELD_COUNT,
            F.format_string(f"expected {FIELD_COUNT} fields, found %d", count),
        )
    ]
    for i, (name, t) in enumerate(REVIEW_LAYOUT):
        if t == "string":
            continue
        raw = F.get(fields, i)
        reasons.append(F.when(_bad_value(raw, _typed_field(raw, t)), F.lit(f"unreadable {name}")))
    joined = F.concat_ws("; ", *reasons)
    return F.when(joined != "", joined)


def file_headers(lines: DataFrame) -> DataFrame:
    """``(file_name, header)``: line 1 of every file, carriage return stripped."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", strip_carriage_return("line").alias("header")
    )


def attach_file_headers(
    lines: DataFrame,
    header_max_files: int = DEFAULT_BROADCAST_MAX_ROWS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Add ``clean_line`` (CR stripped) and ``is_header`` (equals its file's line 1).

    ``headers`` (``file_name``, ``header``) may be supplied when line 1 of a
    file is not among ``lines``, as in a stream whose files span batches.
    """
    cleaned = lines.withColumn("clean_line", strip_carriage_return("line"))
    if headers is None:
        headers = file_headers(lines)
    headers = broadcast_if_small(
        headers.select("file_name", F.col("header").alias("_file_header")), header_max_files
    )
    joined = cleaned.join(headers, "file_name", "left")
    return joined.withColumn(
        "is_header", F.coalesce(F.col("clean_line") == F.col("_file_header"), F.lit(False))
    ).drop("_file_header")


def parse_review_lines(
    lines: DataFrame,
    header_max_files: int = DEFAULT_BROADCAST_MAX_ROWS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Typed reviews from raw lines, with a ``quarantine_reason`` column.

    Input columns: ``file_name``, ``line_no``, ``line``.  Output: ``file_name``,
    ``line_no``, the 15 review columns and ``quarantine_reason`` (NULL for a
    well-formed line).  Header and empty lines are dropped; repeats stay.
    """
    marked = attach_file_headers(
        lines.select("file_name", "line_no", "line"), header_max_files, headers
    )
    body = marked.where(~F.col("is_header") & (F.col("clean_line") != ""))
    fields = F.split(F.col("clean_line"), "\t", -1)
    with_fields = body.select("file_name", "line_no", fields.alias("_fields"))
    typed = type_review_fields(F.col("_fields"))
    return with_fields.select(
        "file_name",
        "line_no",
        *[typed[name].alias(name) for name in REVIEW_COLUMNS],
        quarantine_reason(F.col("_fields")).alias("quarantine_reason"),
    )


def review_line_status(
    lines: DataFrame, header_max_files: int = DEFAULT_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Classify every line: ``header``, ``empty``, ``short``, ``bad_value`` or ``good``."""
    marked = attach_file_headers(
        lines.select("file_name", "line_no", "line"), header_max_files
    )
    fields = F.split(F.col("clean_line"), "\t", -1)
    bad = quarantine_reason(fields).isNotNull()
    status = (
        F.when(F.col("is_header"), "header")
        .when(F.col("clean_line") == "", "empty")
        .when(F.size(fields) != FIELD_COUNT, "short")
        .when(bad, "bad_value")
        .otherwise("good")
    )
    return marked.select("file_name", "line_no", status.alias("status"))


def review_tsv_validation_summary(lines: DataFrame) -> DataFrame:
    """Per file: total, header, empty, short, bad-value and good line counts."""
    status = review_line_status(lines)

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("status") == kind, 1)).alias(f"{kind}_lines")

    return status.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        n("header"),
        n("empty"),
        n("short"),
        n("bad_value"),
        n("good"),
    )


def typed_review_rows(reviews: DataFrame) -> DataFrame:
    """Verified reviews as a typed (product_title, star_rating, review_body) table."""
    return reviews.where(F.col("verified_purchase") == "Y").select(
        "product_title", "star_rating", "review_body"
    )


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as lines: ``(file_name, value)``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), "value"
    )


def parse_tsv_fields(lines: DataFrame, positions: dict[str, int], column: str = "value") -> DataFrame:
    """Split each line at tabs and pick fields by 0-based position (NULL if missing)."""
    fields = F.split(F.col(column), "\t", -1)
    return lines.select(*[F.get(fields, i).alias(name) for name, i in positions.items()])


def drop_header_lines(lines: DataFrame, header: str = HEADER_LINE, column: str = "value") -> DataFrame:
    """Drop every line equal to the header, wherever it appears."""
    return lines.where(strip_carriage_return(column) != header)


def scan_reviews_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read all review TSV files under ``path`` into the typed review table.

    Only line feeds end lines, and quoting is off (a leading ``"`` in a title is
    text).  A file's first line is its header; every line of the file equal to
    it is dropped.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    first = (
        lines.where("start = 0")
        .withColumn("order", F.monotonically_increasing_id())
        .groupBy("file_name")
        .agg(F.min_by("line", "order").alias("line"))
    )
    headers = first.select("file_name", strip_carriage_return("line").alias("header"))
    return parse_review_lines(lines, headers=headers).select(*REVIEW_COLUMNS)
