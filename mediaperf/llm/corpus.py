"""Corpus table schemas and the edge-case conventions shared by all operators.

* Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
* A null ``doc_id`` is preserved and sorts last.
* A document is identified by its id and text. Rows that match on both get the same results; rows that
  only share an id are different documents.
* Operators select the columns they need before adding any, so extra columns cannot cause name collisions.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaperf.operators.joins import lookup_join, prepare_join_table
from mediaperf.operators.ordering import first_per_group
from mediaperf.session import materialize, session_settings
from mediaperf.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

IDENTITY_COLUMNS = ("rank", "text_hash")
MAX_RANK = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def identity_columns() -> list[Column]:
    """Return expressions for ``IDENTITY_COLUMNS``, the non-null composite key that identifies and orders documents."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    return [
        rank.alias("rank"),
        F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
            "text_hash"
        ),
    ]


def nest_with_identity(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the identity columns."""
    return docs.select(F.struct("*").alias("row"), *identity_columns(), *extra_columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and set ``n_chars`` to its length, preserving all other columns."""
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def rewrite_texts(docs: DataFrame, changes: DataFrame, new_text: Column) -> DataFrame:
    """Apply ``new_text`` to documents whose identity is in ``changes``; return all rows with ``n_chars`` recomputed.

    ``new_text`` may reference the columns of ``changes``, and the document's columns through the ``row`` struct.
    """
    deduplicated_changes = prepare_join_table(
        first_per_group(changes, IDENTITY_COLUMNS, IDENTITY_COLUMNS).withColumn(
            "is_changed", F.lit(True)
        )
    )
    text = F.when(F.col("is_changed"), new_text).otherwise(
        F.col("row.text").cast("string")
    )
    joined = lookup_join(
        nest_with_identity(docs), deduplicated_changes.rows, IDENTITY_COLUMNS, "left"
    )
    return with_text(
        joined.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        ),
        F.col("text"),
    )


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and delete its upstream shuffle files before the next phase writes more."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df.select("*"))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or vocabulary with its class definition, which executors would otherwise have to import."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
