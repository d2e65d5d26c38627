"""Menu edits and natural-key hygiene.

A menu patch asks to set one cell, ``(item_id, column_name) := value``, where
the value is text to be cast to the column's type. Patches are labelled first
(unknown or read-only column, missing item, unparseable value) and the
applicable ones are applied all at once: for each cell the patch with the
greatest ``seq`` wins. Instead of one UPDATE per patch, the patches are
reduced per item with ``max_by`` (map-side combined, so an item with a huge
share of the patches costs one partial row per task) and joined to the menu
once. Each patched value is wrapped in a struct, so that "set to NULL" is
told apart from "no patch".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators.keys import flag_repeated, has_match
from brigade.operators.sequences import lag_in_buckets
from brigade.plans.common import Tables

# Columns of the menu a patch may name; item_id is the key and read-only.
MENU_COLUMNS = ("item_id", "category_id", "name", "price", "is_available", "calories")
READ_ONLY = ("item_id",)
EDITABLE = tuple(c for c in MENU_COLUMNS if c not in READ_ONLY)

# Accepted spellings of a boolean patch value (compared in lower case).
TRUE_WORDS = ("true", "t", "yes", "1")
FALSE_WORDS = ("false", "f", "no", "0")

PRICE_TEXT = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
WHOLE_TEXT = r"^-?[0-9]+\z"


def typed_value(column: str, text: Column) -> Column:
    """The patch text cast to the column's type after trimming spaces; NULL
    when it does not parse. A name keeps its spaces."""
    v = F.trim(text)
    if column == "price":
        return F.when(v.rlike(PRICE_TEXT), v.try_cast("decimal(10,2)"))
    if column in ("calories", "category_id"):
        return F.when(v.rlike(WHOLE_TEXT), v.try_cast("int"))
    if column == "is_available":
        low = F.lower(v)
        return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
    return text


def label_patches(patches: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Add ``outcome`` to each patch: unknown_column, read_only, no_row,
    bad_value or applied (the first that holds)."""
    rows = has_match(patches, "item_id", menu_items, flag="_row")
    col_name = F.col("column_name")
    parses = F.lit(False)
    for c in EDITABLE:
        parses = F.when(col_name == c, typed_value(c, F.col("value")).isNotNull()).otherwise(parses)
    outcome = (
        F.when(col_name.isNull() | ~col_name.isin(*MENU_COLUMNS), F.lit("unknown_column"))
        .when(col_name.isin(*READ_ONLY), F.lit("read_only"))
        .when(~F.col("_row"), F.lit("no_row"))
        .when(F.col("value").isNotNull() & ~parses, F.lit("bad_value"))
        .otherwise(F.lit("applied"))
    )
    return rows.withColumn("outcome", outcome).drop("_row")


def menu_patch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each menu patch labelled applied, or why not."""
    t = Tables(spark, data_dir)
    return label_patches(t["menu_patches"], t["menu_items"]).select("seq", "item_id", "column_name", "outcome")


MENU_PATCH_OUTCOMES_SQL = r"""
SELECT seq, item_id, column_name,
  CASE WHEN column_name IS NULL OR column_name NOT IN ('item_id', 'category_id', 'name', 'price', 'is_available', 'calories') THEN 'unknown_column'
       WHEN column_name = 'item_id' THEN 'read_only'
       WHEN NOT EXISTS (SELECT 1 FROM menu_items m WHERE m.item_id = p.item_id) THEN 'no_row'
       WHEN value IS NOT NULL AND NOT (
            CASE column_name
              WHEN 'price' THEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]{0,2})?') AND TRY_CAST(trim(value) AS DECIMAL(10,2)) IS NOT NULL
              WHEN 'calories' THEN regexp_full_match(trim(value), '-?[0-9]+') AND TRY_CAST(trim(value) AS INTEGER) IS NOT NULL
              WHEN 'category_id' THEN regexp_full_match(trim(value), '-?[0-9]+') AND TRY_CAST(trim(value) AS INTEGER) IS NOT NULL
              WHEN 'is_available' THEN lower(trim(value)) IN ('true', 'false', 't', 'f', 'yes', 'no', '1', '0')
              ELSE true END) THEN 'bad_value'
       ELSE 'applied' END AS outcome
FROM menu_patches p
"""


def build_patched_menu(menu_items: DataFrame, patches: DataFrame) -> DataFrame:
    """The menu after applying every applicable patch; ``patched`` counts the
    cells set on each row."""
    applied = label_patches(patches, menu_items).where(F.col("outcome") == "applied")
    latest = applied.groupBy("item_id").agg(
        *[
            F.max_by(
                F.struct(typed_value(c, F.col("value")).alias("v")),
                F.when(F.col("column_name") == c, F.col("seq")),
            ).alias(f"_set_{c}")
            for c in EDITABLE
        ]
    )
    menu = menu_items.join(latest, "item_id", "left")
    values = {
        c: F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)).cast(t)
        for c, t in (("category_id", "int"), ("name", "string"), ("price", "decimal(10,2)"), ("is_available", "boolean"), ("calories", "int"))
    }
    patched = sum((F.col(f"_set_{c}").isNotNull().cast("int") for c in EDITABLE), F.lit(0))
    return menu.select(
        "item_id",
        *[values[c].alias(c) for c in ("category_id", "name", "price", "is_available", "calories")],
        patched.cast("int").alias("patched"),
    )


def apply_menu_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The menu with the latest applicable edit to each cell applied."""
    t = Tables(spark, data_dir)
    return build_patched_menu(t["menu_items"], t["menu_patches"])


def apply_menu_patches_into(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the patched menu to ``target`` (never over the menu it reads)
    and return the menu checks' violations found on it."""
    from brigade.model import MENU_ITEMS
    from brigade.operators.audits import audit_rows
    from brigade.sources.sinks import write_table

    menu = apply_menu_patches(spark, data_dir)
    write_table(menu, target)
    stored = spark.read.parquet(target).drop("patched")
    return audit_rows({MENU_ITEMS.name: stored})


APPLY_MENU_PATCHES_SQL = f"""
WITH o AS ({MENU_PATCH_OUTCOMES_SQL}),
a AS (SELECT p.* FROM menu_patches p JOIN o USING (seq) WHERE o.outcome = 'applied'),
w AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY item_id, column_name ORDER BY seq DESC) = 1),
cell AS (
  SELECT item_id,
    bool_or(column_name = 'category_id') AS s_cat, max(CASE WHEN column_name = 'category_id' THEN TRY_CAST(trim(value) AS INTEGER) END) AS v_cat,
    bool_or(column_name = 'name') AS s_name, max(CASE WHEN column_name = 'name' THEN value END) AS v_name,
    bool_or(column_name = 'price') AS s_price, max(CASE WHEN column_name = 'price' THEN TRY_CAST(trim(value) AS DECIMAL(10,2)) END) AS v_price,
    bool_or(column_name = 'is_available') AS s_av,
    bool_or(CASE WHEN column_name = 'is_available' THEN lower(trim(value)) IN ('true', 't', 'yes', '1') END) AS v_av,
    bool_or(column_name = 'calories') AS s_cal, max(CASE WHEN column_name = 'calories' THEN TRY_CAST(trim(value) AS INTEGER) END) AS v_cal
  FROM w GROUP BY item_id)
SELECT m.item_id,
  CASE WHEN c.s_cat THEN c.v_cat ELSE m.category_id END AS category_id,
  CASE WHEN c.s_name THEN c.v_name ELSE m.name END AS name,
  CASE WHEN c.s_price THEN c.v_price ELSE m.price END AS price,
  CASE WHEN c.s_av THEN c.v_av ELSE m.is_available END AS is_available,
  CASE WHEN c.s_cal THEN c.v_cal ELSE m.calories END AS calories,
  CAST(COALESCE(c.s_cat::INT + c.s_name::INT + c.s_price::INT + c.s_av::INT + c.s_cal::INT, 0) AS INTEGER) AS patched
FROM menu_items m LEFT JOIN cell c USING (item_id)
"""


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applied price change in seq order, with the price before (the
    previous applied price patch of the item, else its stored price) and after.

    The previous patch of an item is found with a bucketed lag: a window per
    (item, seq bucket) and one summary row per bucket, so an item with a huge
    share of the patches is not sorted in one task."""
    t = Tables(spark, data_dir)
    prices = label_patches(t["menu_patches"], t["menu_items"]).where(
        (F.col("outcome") == "applied") & (F.col("column_name") == "price")
    ).select("seq", "item_id", "submitted_at", typed_value("price", F.col("value")).alias("new_price"))
    with_prev = lag_in_buckets(prices, "item_id", "seq", F.floor(F.col("seq") / F.lit(1 << 16)), "new_price", "_prev")
    stored = t["menu_items"].select("item_id", F.col("price").alias("_stored"))
    out = with_prev.join(stored, "item_id", "left").withColumn(
        "old_price", F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_stored"))
    )
    return out.select(
        "seq",
        "item_id",
        "submitted_at",
        "old_price",
        "new_price",
        (F.col("new_price") - F.col("old_price")).cast("decimal(11,2)").alias("change"),
    )


MENU_PRICE_HISTORY_SQL = f"""
WITH o AS ({MENU_PATCH_OUTCOMES_SQL}),
a AS (SELECT p.seq, p.item_id, p.submitted_at, TRY_CAST(trim(p.value) AS DECIMAL(10,2)) AS new_price,
             row_number() OVER (PARTITION BY p.item_id ORDER BY p.seq) AS k
      FROM menu_patches p JOIN o USING (seq) WHERE o.outcome = 'applied' AND p.column_name = 'price'),
h AS (SELECT a.*, (SELECT b.new_price FROM a b WHERE b.item_id = a.item_id AND b.k = a.k - 1) AS prev, a.k > 1 AS has_prev FROM a)
SELECT h.seq, h.item_id, h.submitted_at,
       CASE WHEN h.has_prev THEN h.prev ELSE m.price END AS old_price, h.new_price,
       CAST(h.new_price - CASE WHEN h.has_prev THEN h.prev ELSE m.price END AS DECIMAL(11,2)) AS change
FROM h LEFT JOIN menu_items m USING (item_id)
"""


# ------------------------------------------------------------------ natural keys


def menu_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items whose names are equal once case and surrounding white
    space are ignored, which breaks lookups by name."""
    menu = Tables(spark, data_dir)["menu_items"].select("item_id", "name")
    keyed = menu.withColumn("name_key", F.lower(F.regexp_replace("name", r"^\s+|\s+$", "")))
    keyed = flag_repeated(keyed, "name_key", "_shared", count_col="group_size")
    keyed = flag_repeated(keyed, "name", "exact_repeat")
    return keyed.where("_shared").select("item_id", "name", "name_key", "group_size", "exact_repeat")


MENU_NAME_COLLISIONS_SQL = r"""
WITH k AS (SELECT item_id, name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key FROM menu_items),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY name_key) AS group_size, COUNT(*) OVER (PARTITION BY name) AS same FROM k)
SELECT item_id, name, name_key, group_size, same > 1 AS exact_repeat FROM c WHERE group_size > 1
"""


def phone_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose phone numbers are equal once spaces and dashes are ignored."""
    staff = Tables(spark, data_dir)["staff"].select("staff_id", "phone").where(F.col("phone").isNotNull())
    keyed = staff.withColumn("phone_key", F.regexp_replace("phone", "[ -]", ""))
    keyed = flag_repeated(keyed, "phone_key", "_shared", count_col="group_size")
    keyed = flag_repeated(keyed, "phone", "exact_repeat")
    return keyed.where("_shared").select("staff_id", "phone", "phone_key", "group_size", "exact_repeat")


PHONE_COLLISIONS_SQL = """
WITH k AS (SELECT staff_id, phone, regexp_replace(phone, '[ -]', '', 'g') AS phone_key FROM staff WHERE phone IS NOT NULL),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY phone_key) AS group_size, COUNT(*) OVER (PARTITION BY phone) AS same FROM k)
SELECT staff_id, phone, phone_key, group_size, same > 1 AS exact_repeat FROM c WHERE group_size > 1
"""
