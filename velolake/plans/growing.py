"""A table over files with changing columns: it gains a typed column for every new column that files bring.

Three tables work together. ``<name>_texts`` keeps every row's texts as they
came, ``<name>_types`` says per file and column which types its texts fit, and
``<name>`` shows the typed rows. Types follow from the texts of all files, so
neither the order of loading nor loading a file again changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.text import fits_type
from velolake.plans.sizing import insert_overwrite_partitions
from velolake.plans.versions import publish

# From narrow to wide; whole numbers fit double too, and everything fits string.
TYPES = ("bigint", "double", "boolean")


def text_types(rows: DataFrame) -> DataFrame:
    """Per file and column, whether there is any text and whether all of them fit each type; one pass, merged by ``and``."""
    texts = rows.select("source_file", F.explode("texts").alias("column_name", "text"))
    fits = [F.coalesce(F.bool_and(F.when(F.col("text").isNotNull(), ok)), F.lit(True)).alias(name) for name, ok in fits_type(F.col("text")).items()]
    return texts.groupBy("source_file", "column_name").agg((F.count("text") > 0).alias("filled"), *fits)


def column_types(types: DataFrame) -> dict[str, str]:
    """The narrowest type of each column that fits its texts in all files; ids and columns without any text are strings."""
    every = types.groupBy("column_name").agg(F.bool_or("filled").alias("filled"), *(F.bool_and(t).alias(t) for t in TYPES))
    found = {}
    for row in every.orderBy("column_name").collect():
        typed = row.filled and not row.column_name.endswith("_id")
        found[row.column_name] = next((t for t in TYPES if typed and row[t]), "string")
    return found


def _replace_files(rows: DataFrame, table: str) -> None:
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.partitionBy("source_file").saveAsTable(table)
    insert_overwrite_partitions(rows.hint("rebalance", "source_file"), table)
    spark.catalog.refreshTable(table)


def load_files(rows: DataFrame, table: str) -> DataFrame:
    """Load the files in ``rows`` (source_file, texts: a map from column name to text) into ``table``.

    A file's rows replace those it had. Where the new texts only add columns, the
    stored rows of other files stay as they are and read null there; where a column
    needs a wider type, the table is built again from the kept texts. Readers see the old
    state until the new one is complete, and a load that stops halfway is mended by
    running it again.
    """
    spark = rows.sparkSession
    if rows.where(F.array_contains(F.map_keys("texts"), "source_file")).limit(1).count():
        raise ValueError("a column named source_file would hide the name of the file")
    _replace_files(rows.select("source_file", "texts"), f"{table}_texts")
    files = [r[0] for r in rows.select("source_file").distinct().collect()]
    kept = spark.table(f"{table}_texts")
    loaded = kept.where(F.col("source_file").isin(files))
    _replace_files(text_types(loaded), f"{table}_types")
    types = column_types(spark.table(f"{table}_types"))
    stored = _stored_types(spark, table)
    widened = any(types.get(name) != kind for name, kind in stored.items())
    typed = (kept if widened else loaded).select(
        "source_file", *(F.try_element_at("texts", F.lit(name)).cast(kind).alias(name) for name, kind in types.items())
    )
    return publish(typed.hint("rebalance", "source_file"), table, "source_file", None if widened or not stored else files)


def _stored_types(spark: SparkSession, table: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    return {f.name: f.dataType.simpleString() for f in spark.table(table).schema if f.name != "source_file"}
