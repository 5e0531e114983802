"""Jobs that clean, update and compact tables. They write under `output`, never to their input."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M
from tastegrid.inputs import Inputs, Source
from tastegrid.jobs.daily import radius_for, result_table
from tastegrid.operators import compaction, quality, ratings
from tastegrid.operators.reshape import stack
from tastegrid.operators.scores import SCORE_KEY
from tastegrid.operators.upsert import MergeRule, collapse_changes, has_non_null_keys
from tastegrid.session import map_concurrently
from tastegrid.sources.schemas import CORE_TABLES, SCORE_TABLES
from tastegrid.sources.store import StoredTable
from tastegrid.workspace import materialize, new_folder

log = logging.getLogger(__name__)


def _write_table(df: DataFrame, path: str, key: str) -> StoredTable:
    table = StoredTable(df.sparkSession, path, df.schema, MergeRule([key]))
    table.replace(df)
    return table


def valid_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return reviews with a user and menu ID, and quarantine the rest with rejection reasons."""
    reviews = Inputs(spark, source).table("reviews")
    output = output or new_folder(spark, "reviews")
    _write_table(
        ratings.invalid_reviews(reviews), f"{output}/invalid_reviews", "review_id"
    )
    return ratings.valid_reviews(reviews)


VALID_REVIEWS_SQL = "SELECT * FROM reviews WHERE user_id IS NOT NULL AND menu_id <> -1"


def apply_menu_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    keys: Sequence[str] = ("menu_id",),
    update: str = "price",
) -> DataFrame:
    """Upsert menu changes in `change_id` order into a copy of the menu table and return it.

    A new key is inserted with the values from its first change. Later changes overwrite only the
    column named by `update`. Changes with a null key are quarantined and their count is logged.
    """
    inputs = Inputs(spark, source)
    menus = inputs.table("menu_info")
    changes = inputs.table("menu_changes")
    output = output or new_folder(spark, "menus")
    rule = MergeRule(keys, overwrite=[update])
    valid_changes = collapse_changes(
        changes.where(has_non_null_keys(keys)), rule, "change_id"
    )

    null_key_changes = changes.where(~has_non_null_keys(keys)).distinct()
    rejected_table = _write_table(
        null_key_changes, f"{output}/rejected_menu_changes", "change_id"
    )
    n_rejected = rejected_table.read().count()
    if n_rejected:
        log.warning(
            "%d menu changes have no key; see %s", n_rejected, rejected_table.path
        )

    table = StoredTable.copy_of(menus, f"{output}/menu_info", rule)
    table.upsert(valid_changes, rejected=n_rejected)
    return table.read()


APPLY_MENU_CHANGES_SQL = """WITH changes AS (
    SELECT menu_id, first(restaurant_id ORDER BY change_id) AS restaurant_id,
           first(menu_name ORDER BY change_id) AS menu_name, last(price ORDER BY change_id) AS price
    FROM menu_changes WHERE menu_id IS NOT NULL GROUP BY 1)
SELECT m.* REPLACE (if(c.menu_id IS NULL, m.price, c.price) AS price)
FROM menu_info m LEFT JOIN changes c ON c.menu_id = m.menu_id
UNION ALL SELECT *, NULL FROM changes ANTI JOIN menu_info USING (menu_id)"""


def prune_stale_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Delete stale rows from the stored score tables and return the deleted keys with reasons.

    The daily jobs never delete, so stale rows accumulate. Use the same `output` as those jobs.
    """
    inputs = Inputs(spark, source)
    output = output or new_folder(spark, "daily")
    tables = {name: result_table(inputs, output, name) for name in SCORE_TABLES}
    scores = stack({name: table.read() for name, table in tables.items()})
    radii = {name: radius_for(name, radius_m) for name in tables}
    flagged_scores = materialize(
        quality.with_stale_reason(
            scores, inputs.users, inputs.places, inputs.reviews, radii
        )
    )

    def prune_table(name: str) -> None:
        valid_scores = flagged_scores.where(
            (F.col("table_name") == name) & F.isnull("reason")
        )
        tables[name].replace(valid_scores, "pruned")

    map_concurrently(spark, tables, prune_table)
    return flagged_scores.where(F.isnotnull("reason")).select(
        "table_name", *SCORE_KEY, "reason"
    )


PRUNE_STALE_SCORES_SQL = f"""WITH {sql.SCORES}, {sql.ANCHORS}
SELECT table_name, user_id, restaurant_id,
       CASE WHEN u.user_id IS NULL THEN 'user_gone' WHEN a.user_id IS NULL THEN 'user_inactive'
            WHEN r.restaurant_id IS NULL THEN 'restaurant_gone'
            WHEN if(table_name = 'user_predict_1', {sql.kilometers("u", "r")} <= 3,
                    {sql.meters("u", "r")} < 3000) IS NOT TRUE THEN 'out_of_range' END AS reason
FROM scores LEFT JOIN user_info u USING (user_id) LEFT JOIN anchors a USING (user_id)
LEFT JOIN restaurant_info r USING (restaurant_id) WHERE reason IS NOT NULL"""


def narrow_types(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the input tables downcast to the narrowest numeric types and return column statistics.

    Each table is written atomically to `<output>/narrow_<name>` and overwritten by subsequent
    runs.
    """
    output = output or new_folder(spark, "narrow")
    tables = Inputs(spark, source).tables(*CORE_TABLES)

    def downcast_table(name: str) -> DataFrame:
        downcast_df = compaction.narrow_types(tables[name])
        table = _write_table(
            downcast_df, f"{output}/narrow_{name}", downcast_df.columns[0]
        )
        return compaction.describe_types(table.read())

    return stack(map_concurrently(spark, tables, downcast_table)).withColumnRenamed(
        "type", "new_type"
    )


NARROW_TYPES_SQL = f"""WITH {sql.NUMERIC_CELLS}, ranges AS (
    SELECT table_name, column_name, kind, count(v) AS n_values, min(v) AS low, max(v) AS high,
           bool_or(isinf(v) OR v <> floor(v)) AS fractional
    FROM (SELECT *, if(isnan(x), NULL, x) AS v FROM cells) GROUP BY 1, 2, 3)
SELECT table_name, column_name,
       CASE WHEN fractional THEN 'float'
            WHEN n_values = 0 OR (low >= -128 AND high <= 127) THEN 'tinyint'
            WHEN low >= -32768 AND high <= 32767 THEN 'smallint'
            WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int'
            WHEN kind = 'bigint' OR (low >= -pow(2, 63) AND high < pow(2, 63)) THEN 'bigint'
            ELSE 'float' END AS new_type,
       n_values, if(new_type = 'float', low::FLOAT::DOUBLE, low) AS min_value,
       if(new_type = 'float', high::FLOAT::DOUBLE, high) AS max_value
FROM ranges"""
