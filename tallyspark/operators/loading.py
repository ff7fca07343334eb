"""Keyed loading rules: blank keys, required fields, first valid row per key, stored rows win."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from tallyspark.functions.numbers import parse_decimal_text, parse_integer_text

STUDENT_KEY = "id_student"
STUDENT_REQUIRED = ("id_student", "surname", "name", "average_score")
STUDENT_COLUMNS = ("id_student", "id_level", "id_direction", "id_type", "surname", "name",
                   "patronymic", "average_score")


def drop_blank_keys(rows: DataFrame, key: str = STUDENT_KEY) -> DataFrame:
    """Rows whose key cell is filled; everything else about them is left as read."""
    return rows.filter(F.col(key).isNotNull())


def valid_rows(rows: DataFrame, required: tuple[str, ...] = STUDENT_REQUIRED) -> DataFrame:
    """Rows with every required field present."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return rows.filter(cond)


def first_valid_per_key(rows: DataFrame, key: str, order: str, columns: tuple[str, ...],
                        required: tuple[str, ...]) -> DataFrame:
    """Per ``key``, the valid row with the smallest ``order`` (its load position).

    Invalid rows are dropped first, so they never shadow a later valid row of their key.
    The choice is an aggregate (minimum of ``(order, row)``), which Spark combines on the
    map side before the shuffle, so a key repeated in a third of all rows still reaches
    the reducer as one partial row per input partition.
    """
    others = [c for c in columns if c != key]
    best = F.min(F.struct(F.col(order).alias("_order"), *[F.col(c) for c in others])).alias("_row")
    return (valid_rows(rows, required).groupBy(key).agg(best)
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def first_valid_sheet_rows(sheet: DataFrame, schema: StructType) -> DataFrame:
    """Typed rows of a sheet read as text (``row_no, cells``): the first valid row per key.

    ``schema`` names the cells by position, the key first, and ends with ``row_no``. A row is
    valid when all its cells are filled and its number cells hold proper numbers.
    """
    names = schema.fieldNames()
    parse = {LongType(): parse_integer_text, DoubleType(): parse_decimal_text}
    cells = [parse.get(field.dataType, lambda text: F.nullif(text, F.lit("")))(F.get("cells", F.lit(i))).alias(field.name)
             for i, field in enumerate(schema.fields[:-1])]
    return first_valid_per_key(sheet.select(*cells, "row_no"), names[0], "row_no", tuple(names), tuple(names))


def insert_or_ignore(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Stored rows win: incoming rows whose key is already stored are ignored."""
    fresh = incoming.join(stored.select(key), key, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def loaded_students(sheet: DataFrame) -> DataFrame:
    """The loaded student table: first valid sheet row per ``id_student``, in sheet order."""
    return first_valid_per_key(sheet, STUDENT_KEY, "sheet_row", STUDENT_COLUMNS, STUDENT_REQUIRED)


def rejected_rows(sheet: DataFrame, key: str = STUDENT_KEY, order: str = "sheet_row",
                  required: tuple[str, ...] = STUDENT_REQUIRED) -> DataFrame:
    """Every sheet row the load does not take, with its reason.

    ``blank_key`` (no key), ``missing_required`` (a required field is null) or
    ``duplicate_key`` (a valid row of the same key comes earlier). Each row that is not
    the kept row of its key appears exactly once.
    """
    missing = F.lit(False)
    for name in required:
        if name != key:
            missing = missing | F.col(name).isNull()
    first = (valid_rows(sheet, required).groupBy(key)
             .agg(F.min(order).alias("_first")))
    tagged = sheet.join(first, key, "left")
    reason = (F.when(F.col(key).isNull(), "blank_key")
              .when(missing, "missing_required")
              .when(F.col(order) != F.col("_first"), "duplicate_key"))
    return (tagged.select(F.col(order), F.col(key), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def record_conflicts(sheet: DataFrame) -> DataFrame:
    """Fields in which other sheet rows of a student contradict the loaded record.

    Filled cells count, those of incomplete rows too; empty ones contradict nothing. One row per student
    and field, with the number of different contradicting values and the last row that has one.
    """
    fields = [c for c in STUDENT_COLUMNS if c != STUDENT_KEY]
    loaded = loaded_students(sheet).select(STUDENT_KEY, F.struct(*fields).alias("loaded"))
    cells = [F.when(~F.col(f"loaded.{c}").eqNullSafe(F.col(c)), F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")))
             for c in fields]
    differing = (sheet.join(loaded, STUDENT_KEY).select(STUDENT_KEY, "sheet_row", F.explode(F.array(*cells)).alias("cell"))
                 .filter("cell.value is not null"))
    # Values are made distinct first, so that a student with very many rows is combined in every task.
    values = differing.groupBy(STUDENT_KEY, "cell.field", "cell.value").agg(F.max("sheet_row").alias("last_row"))
    return values.groupBy(STUDENT_KEY, "field").agg(F.count(F.lit(1)).alias("other_values"), F.max("last_row").alias("last_row"))


def get_or_create_dimension(dim: DataFrame, rows: DataFrame, name_col: str, dim_id: str, dim_name: str,
                            order: str, first_id: int) -> tuple[DataFrame, DataFrame]:
    """Add the unseen names of ``rows`` to dimension ``dim`` and swap names for ids.

    New names (non-null, exact text) get dense ids from ``first_id`` in order of their first
    appearance (smallest ``order``). Returns (the grown dimension, ``rows`` with ``dim_id``;
    null where the name is null).
    """
    from tallyspark.functions.ids import assign_dense_ids
    from tallyspark.functions.joins import broadcast_if_small
    from tallyspark.session import materialize

    firsts = (rows.filter(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias(dim_name))
              .agg(F.min(order).alias("_first")))
    unseen = firsts.join(dim.select(dim_name), dim_name, "left_anti")
    added = assign_dense_ids(unseen, ["_first", dim_name], dim_id, start=first_id).select(dim_id, dim_name)
    grown = materialize(dim.select(dim_id, dim_name).unionByName(added))
    # A dimension is usually small: broadcast it after a bounded count, so a name held by
    # a third of all rows does not land in one join partition.
    keyed = rows.join(broadcast_if_small(grown.withColumnRenamed(dim_name, name_col)), name_col, "left")
    return grown, keyed
