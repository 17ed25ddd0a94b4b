"""Validate raw archive JSON lines into clean events and a quarantine.

Each line is parsed once into Spark's semi-structured VARIANT value
(``try_parse_json``), and every field is checked against the declared schema
below before it is extracted with its type.  Nothing is
inferred, no Python runs per row, and a line is either clean or rejected with
the first failing check, so clean and rejected rows partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = {
    "bad_id": {"id": "digits"},
    "bad_type": {"type": "string"},
    "bad_actor": {"actor.id": "bigint", "actor.login": "string"},
    "bad_repo": {"repo.id": "bigint", "repo.name": "string"},
    "bad_time": {"created_at": "instant"},
}
"""The fields of an archive event line and their kinds, by the reason that
rejects a line without them, in the order of the checks.  ``string`` is a
non-empty JSON string, ``bigint`` a JSON integer, ``digits`` either an integer or
a string of digits that fits 64 bits, and ``instant`` ``YYYY-MM-DDTHH:MM:SSZ`` in
UTC.  Other fields are ignored."""

CLEAN_COLUMNS = [
    "file_name",
    "line_no",
    "event_id",
    "type",
    "user_id",
    "login",
    "repo_id",
    "repo_name",
    "created_at",
]
REJECTED_COLUMNS = ["file_name", "line_no", "line", "reason"]
CLEAN_SCHEMA = (
    "file_name string, line_no bigint, event_id bigint, type string, user_id bigint, login string, "
    "repo_id bigint, repo_name string, created_at timestamp"
)
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string"
"""Declared layouts of stored clean and rejected rows: a table without rows may
have no file to read its columns from."""

_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def parse_closed(text: Column) -> Column:
    """Parse a text as the first element of a list that a 0 closes: anything after
    the first value then breaks the list or shows as another element."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))


def is_one_object(text: Column, doc: str = "_doc") -> Column:
    """Whether a text without white space at its start, parsed by ``parse_closed``
    into the column ``doc``, is one JSON object and nothing else."""
    closed = F.expr(f"try_variant_get({doc}, '$[1]', 'string')") == "0"
    return F.coalesce(text.startswith("{") & closed & F.expr(f"variant_get({doc}, '$[2]') IS NULL"), F.lit(False))


def _get(path: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get(_doc, '$[0].{path}', '{type_name}')")


def _field(path: str, kind: str) -> Column:
    """The field's value if it is of the declared kind, else null."""
    text = _get(path, "string")
    actual = F.expr(f"schema_of_variant(variant_get(_doc, '$[0].{path}'))")
    if kind == "bigint":
        return F.when(actual == "BIGINT", _get(path, "bigint"))
    if kind == "digits":
        return F.when((actual == "BIGINT") | ((actual == "STRING") & text.rlike(r"^[0-9]+\z")), text.try_cast("bigint"))
    if kind == "instant":
        fine = (actual == "STRING") & text.rlike(_TIME_TEXT)
        return F.when(fine, F.try_to_timestamp(text, F.lit(_TIME_PATTERN)))
    return F.when((actual == "STRING") & (text != ""), text)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and check every line; adds the event columns and ``reason``
    (null for a clean line).  Surrounding white space, including a carriage
    return, is ignored; JSON escapes are decoded.

    The result is built by a generator, which keeps filters on it from being pushed
    below and repeating the parse.  Lines that repeat a key in one object need
    ``spark.sql.variant.allowDuplicateKeys`` (see ``repograph.session``)."""
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = lines.withColumn("_doc", parse_closed(text))
    fields = {path: _field(path, kind) for checks in LINE_SCHEMA.values() for path, kind in checks.items()}
    reason = F.when(~is_one_object(text), "malformed")
    for name, checks in LINE_SCHEMA.items():
        missing = F.lit(False)
        for path in checks:
            missing = missing | fields[path].isNull()
        reason = reason.when(missing, name)
    event = F.struct(*[value.alias(name) for name, value in zip(CLEAN_COLUMNS[2:], fields.values())], reason.alias("reason"))
    return parsed.select("file_name", "line_no", "line", F.inline(F.array(event)))


def clean_events(validated: DataFrame) -> DataFrame:
    """Clean rows of a validated frame, in the flat event layout keyed by
    file and line."""
    return validated.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Quarantined rows: the stored line unchanged and its first failing check."""
    return validated.filter(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def sanitize_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(clean, rejected)``."""
    validated = validate_lines(lines)
    return clean_events(validated), rejected_lines(validated)


def read_hourly_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the archive's compressed hourly files, stored below ``path`` in one folder
    ``file_name=<name>`` each.  Only a line feed ends a line.  ``line_no`` is null: numbering
    would need all lines of a file in one task."""
    raw = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(path)
    return raw.select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
