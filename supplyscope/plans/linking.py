"""Groups of suppliers that are probably the same company.

Two suppliers are linked when they share a tax number (inn) or a normalised
name; groups are the connected components of those links.  Instead of every
pair of suppliers that share a value (quadratic in a large group), each
supplier is linked to the smallest one that holds the value.

Names that differ by a misspelling are found apart, as pairs of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyscope.operators.components import connected_components
from supplyscope.plans.cleanse import CLEANSED_SUPPLIERS_SQL, cleanse_suppliers
from supplyscope.session import stored
from supplyscope.sources.tables import read_staged


def normalised_name(name: Column) -> Column:
    """Lower case, without the characters " « », inner runs of spaces made
    one, ends trimmed."""
    no_quotes = F.regexp_replace(F.lower(name), '["«»]', "")
    return F.trim(F.regexp_replace(no_quotes, " +", " "))


def link_values(suppliers: DataFrame) -> DataFrame:
    """(supplier_id, value) pairs: one per non-NULL inn and normalised name,
    kept only for values held by two or more suppliers."""
    s = suppliers.where(F.col("supplier_id").isNotNull())
    by_inn = s.where(F.col("inn").isNotNull()).select("supplier_id", F.concat(F.lit("inn:"), F.col("inn")).alias("value"))
    norm = normalised_name(F.col("supplier_name"))
    by_name = s.where(norm.isNotNull()).select("supplier_id", F.concat(F.lit("name:"), norm).alias("value"))
    pairs = by_inn.unionByName(by_name).distinct()
    shared = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") >= 2).select("value")
    return pairs.join(shared, "value", "left_semi")


def connected_groups(pairs: DataFrame) -> DataFrame:
    """(supplier_id, group_id) for every supplier in ``pairs``; group_id is
    the smallest supplier id reachable through shared values."""
    first = pairs.groupBy("value").agg(F.min("supplier_id").alias("first_id"))
    groups = connected_components(pairs.join(first, "value").select("supplier_id", "first_id").distinct())
    return groups.select(F.col("node").alias("supplier_id"), F.col("component").alias("group_id"))


def supplier_link_groups(suppliers: DataFrame) -> DataFrame:
    """One row per supplier in a group of two or more: its group id (the
    smallest member id) and the group size."""
    groups = connected_groups(link_values(suppliers))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").where(F.col("group_size") >= 2).select("supplier_id", "group_id", "group_size")


def supplier_link_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_link_groups(cleanse_suppliers(read_staged(spark, tables_dir).suppliers))


#: Greatest number of characters to insert, delete or replace between similar names.
MAX_EDITS = 2
#: Names of up to so many characters have too few pairs of characters to be found by.
SHORT_NAME = 2 * MAX_EDITS + 2


def rare_character_pairs(names: DataFrame) -> DataFrame:
    """(key, name): each longer name under its rarest pairs of neighbouring characters.

    An edit changes at most two such pairs, so of the ``2 * MAX_EDITS + 1`` rarest
    pairs of two similar names at least one is the same in both.  Repeated pairs are
    numbered, which makes them different.  Rare keys keep the groups small."""
    long = names.where(F.length("name") > SHORT_NAME)
    places = F.transform(F.sequence(F.lit(1), F.length("name") - 1), lambda i: F.substring(F.col("name"), i, F.lit(2)))
    pairs = long.select("name", F.posexplode(places).alias("place", "pair"))
    repeat = F.row_number().over(Window.partitionBy("name", "pair").orderBy("place"))
    keyed = pairs.select("name", F.concat_ws("/", repeat, "pair").alias("key"))
    counted = keyed.join(keyed.groupBy("key").count(), "key")
    rarest = F.row_number().over(Window.partitionBy("name").orderBy("count", "key"))
    return counted.withColumn("rank", rarest).where(F.col("rank") <= 2 * MAX_EDITS + 1).select("key", "name")


def shortened_names(names: DataFrame) -> DataFrame:
    """(key, name): each short name, and those that an edit or two may turn into
    one, under what is left after deleting up to ``MAX_EDITS`` of its characters.
    Similar names have such a rest in common."""
    left = names.where(F.length("name") <= SHORT_NAME + MAX_EDITS).select("name", F.col("name").alias("key"))
    for _ in range(MAX_EDITS):
        cut = F.transform(F.sequence(F.lit(1), F.length("key")), lambda i: F.concat(F.substring(F.col("key"), F.lit(1), i - 1), F.substring(F.col("key"), i + 1, F.length("key"))))
        shorter = left.where(F.length("key") > 0).select("name", F.explode(cut).alias("key"))
        left = left.unionByName(shorter).distinct()
    return left.select(F.concat(F.lit("cut/"), "key").alias("key"), "name")


def similar_supplier_names(suppliers: DataFrame) -> DataFrame:
    """Pairs of different normalised names that one or two edits separate, each
    with the number of suppliers that bear it."""
    named = suppliers.select("supplier_id", normalised_name(F.col("supplier_name")).alias("name")).where(F.length("name") > 0)
    names = stored(named.groupBy("name").agg(F.count(F.lit(1)).alias("suppliers")), "supplier-names")
    keys = stored(rare_character_pairs(names).unionByName(shortened_names(names)), "name-keys")
    a, b = (keys.select("key", F.col("name").alias(f"name_{side}")) for side in "ab")
    near = (F.col("name_a") < F.col("name_b")) & (F.abs(F.length("name_a") - F.length("name_b")) <= MAX_EDITS)
    distance = F.levenshtein("name_a", "name_b", MAX_EDITS)
    pairs = a.join(b, "key").where(near).select("name_a", "name_b", distance.alias("distance")).where(F.col("distance") > 0).distinct()
    for side in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("suppliers").alias(f"suppliers_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "suppliers_a", "suppliers_b")


def similar_supplier_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_supplier_names(cleanse_suppliers(read_staged(spark, tables_dir).suppliers))


# Reference SQL (DuckDB) over the staged tables: every pair of names.  DuckDB's
# distance counts bytes, so other letters are first replaced by one byte each.

_LETTERS = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя×ø\u2011", "ABCDEFGHIJKLMNOPQRSTUVWXYZ[]{}<>|^~_"
SIMILAR_SUPPLIER_NAMES_SQL = (
    "WITH names AS (SELECT name, count(*) AS suppliers FROM (SELECT trim(regexp_replace(regexp_replace(lower(supplier_name), '[\"«»]', '', 'g'), ' +', ' ', 'g'), ' ') "
    f"AS name FROM ({CLEANSED_SUPPLIERS_SQL})) WHERE name <> '' GROUP BY name), "
    f"plain AS (SELECT *, translate(name, '{_LETTERS[0]}', '{_LETTERS[1]}') AS bytes FROM names) "
    "SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.bytes, b.bytes) AS INTEGER) AS distance, "
    "a.suppliers AS suppliers_a, b.suppliers AS suppliers_b FROM plain AS a JOIN plain AS b ON a.name < b.name AND levenshtein(a.bytes, b.bytes) <= 2"
)
