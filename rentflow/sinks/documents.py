"""A document collection stored as JSON lines; writes only append (insert, never upsert)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "city STRING, avg_price DOUBLE"


def append_documents(df: DataFrame, collection: str, fmt: str = "json", options: dict | None = None) -> None:
    """Appends one document per row of ``df`` to ``collection``.

    With ``fmt="json"`` the collection is a folder of JSON lines and numbers stay numeric.  Another
    format name (for example a document-store connector installed on the cluster) receives
    ``collection`` as its path and the given options.
    """
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    writer.save(collection)


def read_documents(spark: SparkSession, collection: str, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """All documents of a JSON-lines collection."""
    return spark.read.schema(schema).json(collection)
