"""Schema validation for raw agent records, whose numeric fields arrive as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.avro import Field
from callmeter.schema import EVENT_TIME_RANGE
from callmeter.sources.registry import INITIAL_SCHEMA, EventSchema, to_sql_type

# ASCII digits with an optional minus sign. Spark's cast alone also accepts spaces and a plus sign.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def _validate_field(field: Field) -> Column:
    """Return the field's validation error code, or null if its value is valid."""
    raw = F.col(field.name).cast("string")
    parsed = raw.try_cast(to_sql_type(field))
    error = F.when(raw.isNull(), "missing" if field.null_branch is None else None)
    if field.kind not in ("int", "long"):
        return error.when(parsed.isNull(), "wrong_type")
    in_range = (
        parsed.between(*EVENT_TIME_RANGE)
        if field.name == "event_time"
        else parsed.isNotNull()
    )
    error = error.when(~raw.rlike(_INTEGER_PATTERN), "not_integer")
    return error.when(~in_range.eqNullSafe(True), "out_of_range")


def _get_fields_to_validate(records: DataFrame, schema: EventSchema) -> list[Field]:
    """Return the schema's required fields and any optional fields present in `records`."""
    columns = records.columns
    return [
        field
        for field in schema.fields
        if field.null_branch is None or field.name in columns
    ]


def is_valid(records: DataFrame, schema: EventSchema = INITIAL_SCHEMA) -> Column:
    """Return whether a record has all required fields and every value is valid for its type."""
    return F.coalesce(
        *map(_validate_field, _get_fields_to_validate(records, schema))
    ).isNull()


def with_validation_errors(
    records: DataFrame, schema: EventSchema = INITIAL_SCHEMA
) -> DataFrame:
    """Add a `problems` array of validation errors, which is null for valid records."""
    errors = F.when(~is_valid(records, schema), _validation_errors(records, schema))
    return records.withColumn("problems", errors)


def _validation_errors(records: DataFrame, schema: EventSchema) -> Column:
    checks = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            _validate_field(field).alias("problem"),
            F.col(field.name).cast("string").alias("raw_value"),
        )
        for field in _get_fields_to_validate(records, schema)
    )
    return F.filter(F.array(*checks), lambda check: check["problem"].isNotNull())


def get_field_errors(
    records: DataFrame, schema: EventSchema = INITIAL_SCHEMA
) -> DataFrame:
    """Return a row per invalid field: 'missing', 'not_integer', 'out_of_range' or 'wrong_type'."""
    invalid_records = records.filter(~is_valid(records, schema))
    return invalid_records.select(
        "record_id", F.inline_outer(_validation_errors(records, schema))
    )
