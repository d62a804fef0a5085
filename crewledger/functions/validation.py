"""Ledger constraints and helpers for validating raw feed rows against them.

Invalid values never raise an exception. Each row gets an ``error_code`` and an ``error_text``
instead, so one invalid request cannot fail a run over millions of valid ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    struct,
    substr,
    when,
)

from crewledger.functions.rules import total_length
from crewledger.functions.sieves import apply_bloom_filter
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import new_scratch_dir

# Validation errors use standard SQLSTATE codes.
BAD_JSON = "22032"
BAD_DATE = "22007"
BAD_LABEL = "01000"
TOO_LONG = "22001"
OUT_OF_RANGE = "22003"
AMBIGUOUS = "21000"
CONSTRAINT_VIOLATED = "23000"
NO_SUCH_ROW = "02000"
NOT_SUPPORTED = "0A000"

# Error code and text recorded in the call log for a valid row.
NO_ERROR = "NO ERROR"
NO_ERROR_TEXT = "insert OK"

# Maximum length of each text column, in code points.
MAX_CHARACTERS = {
    "address": 100,
    "job_comment": 255,
    "first_name": 100,
    "surname": 100,
    "type_name": 15,
    "type_comment": 255,
    "pay_month": 15,
}

# Inclusive bounds for each type of numeric column.
LENGTH_RANGE = (-32768, 32767)
CAMERA_RANGE = (-128, 127)
YEAR_RANGE = (0, 65535)

# Allowed work type names.
TYPE_NAMES = [
    "mount",
    "demount",
    "camera",
    "registrator",
    "other_mount",
    "other_demount",
]

# (rejection condition, error code, error message)
ValidationRule = tuple[Column, str, str]

_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def truncate_long_numbers(text: str) -> Column:
    """Truncate JSON numbers to fit Spark's parser, which rejects those over 1,000 digits.

    If the text is long enough to contain such a number, digit sequences outside strings are
    truncated to two digits. This preserves JSON validity and types, and no job uses the values.
    """
    truncated = regexp_replace(text, rf"({_JSON_STRING})|(\d\d)\d++", "$1$3")
    return when(octet_length(text) > 1000, truncated).otherwise(col(text))


def is_json(text: str) -> Column:
    """Check whether a text column consists of exactly one standard JSON value.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an
    array and followed by a sentinel that must parse as the second element. Strings in the input
    are prefixed so they cannot collide with the sentinel.
    """
    prefixed = regexp_replace(truncate_long_numbers(text), _JSON_STRING, '"=$1"')
    wrapped = concat(lit("["), prefixed, lit(',"end"]'))
    return get(from_json(wrapped, "array<string>", _STANDARD_JSON), 1).eqNullSafe("end")


def explode_names(rows: DataFrame, text: str) -> DataFrame:
    """Explode a column of JSON name arrays into ``is_array``, ``pos`` and ``full_name``.

    Returns one row per element, with a null ``full_name`` for non-string elements, and drops the
    source column. An empty array or a non-array value yields one row with a null ``pos``.

    The text is parsed as in ``is_json``. The prefix also distinguishes JSON strings from other
    elements, which Spark silently coerces to strings.
    """
    prefixed = regexp_replace(truncate_long_numbers(text), _JSON_STRING, '"=$1"')
    wrapped = concat(lit("["), prefixed, lit(',["end"]]'))
    elements = when(get(get("parsed", 1), 0) == "end", get("parsed", 0))
    name = when(col("element").startswith("="), substr("element", lit(2)))
    return (
        rows.withColumn(
            "parsed", from_json(wrapped, "array<array<string>>", _STANDARD_JSON)
        )
        .withColumn("is_array", elements.isNotNull())
        .select("*", posexplode_outer(elements).alias("pos", "element"))
        .withColumn("full_name", name)
        .drop(text, "parsed", "element")
    )


def parse_strict_date(text: str) -> Column:
    """Parse a YYYY-MM-DD date in the year 1000 or later; return null for any other value."""
    well_formed = col(text).rlike(r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z")
    return when(well_formed, col(text).try_cast("date"))


def given_value(name: str, default: int | bool | None = None) -> Column:
    """Return an edit's value for a column, even an explicit null, or ``default`` if omitted."""
    return when(array_contains("given", name), col(name)).otherwise(default).alias(name)


def text_length_rules(*columns: str) -> list[ValidationRule]:
    """Build maximum-length validation rules for the given text columns."""
    return [
        (length(name) > limit, TOO_LONG, f"{name} is longer than {limit} characters")
        for name, limit in MAX_CHARACTERS.items()
        if name in columns
    ]


def material_range_rules() -> list[ValidationRule]:
    """Build range validation rules for the lengths and camera count of a materials row."""
    range_checks = [(name, col(name), LENGTH_RANGE) for name in LENGTH_COLUMNS] + [
        ("total_length", total_length(), LENGTH_RANGE),
        ("camera", col("camera"), CAMERA_RANGE),
    ]
    return [
        (~value.between(low, high), OUT_OF_RANGE, f"{name} lies outside {low}..{high}")
        for name, value, (low, high) in range_checks
    ]


def first_validation_error(
    rules: list[ValidationRule], judged: bool = False
) -> dict[str, Column]:
    """Return ``error_code`` and ``error_text`` for the first rule a row violates.

    Null conditions pass. Set ``judged`` for previously validated rows to keep existing errors.
    """
    errors = [
        when(condition, lit([code, message])) for condition, code, message in rules
    ]
    if judged:
        is_rejected = col("error_code") != NO_ERROR
        errors.insert(0, when(is_rejected, array("error_code", "error_text")))
    first_error = coalesce(*errors, lit([NO_ERROR, NO_ERROR_TEXT]))
    return {"error_code": first_error[0], "error_text": first_error[1]}


def reject_duplicates(
    rows: DataFrame,
    stored: DataFrame | None,
    key: list[str],
    order: list[str],
    cause: str,
    is_checkpointed: bool = False,
) -> DataFrame:
    """Enforce a unique constraint on validated rows, as if inserted sequentially in ``order``.

    A row is rejected if its key exists in ``stored`` or in an earlier accepted row. Previously
    rejected rows don't reserve their key, and keys containing a null never conflict.

    Both sides are pre-aggregated to one row per key before the shuffle, and the result is joined
    back on ``order``, which is unique, so no single task receives all rows of a hot key. ``rows``
    is read twice, so it is checkpointed unless ``is_checkpointed`` is set.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    rows = rows if is_checkpointed else rows.checkpoint()
    is_eligible = col("error_code") == NO_ERROR
    for name in key:
        is_eligible &= col(name).isNotNull()

    candidates = (
        rows.filter(is_eligible).groupBy(*key).agg(F.min(struct(*order)).alias("first"))
    )
    if stored is not None:
        # Materializing the candidates gives Spark size statistics. If they are few, it filters the
        # stored table during the scan. Otherwise, the Bloom filter prunes most of it pre-shuffle.
        candidates.write.parquet(scratch_dir)
        candidates = spark.read.schema(candidates.schema).parquet(scratch_dir)
        existing_keys = apply_bloom_filter(stored.select(*key), candidates.select(*key))
        existing_keys = existing_keys.distinct().join(candidates, key, "left_semi")
        candidates = candidates.join(existing_keys, key, "left_anti")
    accepted = candidates.select("first.*", lit(True).alias("won"))

    rule = (is_eligible & col("won").isNull(), CONSTRAINT_VIOLATED, cause)
    validated = rows.join(accepted, order, "left").withColumns(
        first_validation_error([rule], judged=True)
    )
    return validated.drop("won")
