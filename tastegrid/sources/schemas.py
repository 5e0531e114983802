"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_SCORES_SCHEMA = "user_id bigint, restaurant_id bigint, predict double"

SCHEMAS = {
    "user_info": "user_id bigint, lat double, lng double",
    "restaurant_info": (
        "restaurant_id bigint, restaurant_name string, category string,"
        " lat double, lng double, min_order bigint"
    ),
    "menu_info": (
        "menu_id bigint, restaurant_id bigint, menu_name string, price double, details string"
    ),
    "reviews": (
        "review_id bigint, user_id bigint, restaurant_id bigint, menu_id bigint, like_dislike int,"
        " written_at timestamp_ntz, stored_at timestamp_ntz, body string"
    ),
    "user_moves": "move_id bigint, user_id bigint, lat double, lng double, moved_at timestamp_ntz",
    "menu_changes": (
        "change_id bigint, menu_id bigint, restaurant_id bigint, menu_name string, price double"
    ),
    "user_comp": "user_id bigint, target_user_id bigint, similarity double",
    "user_predict": _SCORES_SCHEMA,
    "user_predict_1": _SCORES_SCHEMA,
    "user_predict_2": _SCORES_SCHEMA,
    "user_factors": "user_id bigint, bias double, factors array<float>",
    "menu_factors": "menu_id bigint, bias double, factors array<float>",
}

# Tables included in profiling and compaction.
CORE_TABLES = ("user_info", "restaurant_info", "menu_info", "reviews", "user_comp")

# Output tables of the similarity job and the three recommenders.
SIMILARITIES = "user_comp"
MENU_MODEL_SCORES = "user_predict"
RESTAURANT_MODEL_SCORES = "user_predict_1"
CF_SCORES = "user_predict_2"
SCORE_TABLES = (MENU_MODEL_SCORES, RESTAURANT_MODEL_SCORES, CF_SCORES)


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


def check_schema(
    actual_schema: StructType, expected_ddl: str, source_name: str
) -> None:
    """Raise `SchemaError` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(expected_ddl):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = F.array(*(F.struct(*map(F.lit, row)).cast(schema) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(ArrayType(schema)))
    )
