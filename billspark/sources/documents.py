"""Invoices as JSON documents: export with ordered child arrays, and import
back into header, line and payment rows with declared schemas.

Child rows are grouped per invoice (bounded by one invoice's lines) and
joined to the headers; malformed documents are routed to a rejects output
by the JSON reader's corrupt-record column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from billspark.operators.common import by_invoice
from billspark.sources.schemas import schema

CORRUPT = "_corrupt_record"


# Documents of a file.  Compressed files are read whole by one task, so they must not grow with the table.
FILE_DOCUMENTS = 100_000


def _children(rows: DataFrame, table: str, collect=F.collect_list) -> DataFrame:
    cols = schema(table).fieldNames()
    return rows.groupBy("parent").agg(
        F.array_sort(collect(F.struct(*cols))).alias("children"))


def invoice_documents(invoices: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per invoice: name and its JSON document (nulls written as null)."""
    # Repeated lines are dropped while they are gathered, so that lines are shuffled only once.
    # They are shuffled as rows, which take less room than arrays gathered before.
    items = _children(by_invoice(lines), "sales_invoice_item", F.collect_set).withColumnRenamed(
        "children", "items")
    pays = _children(payments, "invoice_payment").withColumnRenamed("children", "payments")
    # Child structs start with (parent, idx), so sorting them orders by idx.
    heads = invoices.join(items.withColumnRenamed("parent", "name"), "name", "left") \
        .join(pays.withColumnRenamed("parent", "name"), "name", "left")
    empty_items = F.array().cast(ArrayType(schema("sales_invoice_item")))
    empty_pays = F.array().cast(ArrayType(schema("invoice_payment")))
    doc = F.struct(*[F.col(c) for c in schema("sales_invoice").fieldNames()],
                   F.coalesce("items", empty_items).alias("items"),
                   F.coalesce("payments", empty_pays).alias("payments"))
    return heads.select("name", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def document_schema() -> StructType:
    fields = list(schema("sales_invoice").fields)
    fields.append(StructField("items", ArrayType(schema("sales_invoice_item"))))
    fields.append(StructField("payments", ArrayType(schema("invoice_payment"))))
    fields.append(StructField(CORRUPT, StringType()))
    return StructType(fields)


def write_documents(docs: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write documents as JSON lines text files, compressed because every document repeats all column names."""
    docs.select("doc").write.mode("errorifexists").option("compression", compression).option(
        "maxRecordsPerFile", FILE_DOCUMENTS).text(path)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Written documents as (name, doc) rows, read back from the JSON lines files."""
    return spark.read.text(path).select(
        F.get_json_object("value", "$.name").alias("name"), F.col("value").alias("doc"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Parse JSON lines documents with the declared schema (PERMISSIVE, corrupt rows kept)."""
    return spark.read.schema(document_schema()).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", CORRUPT).json(path)


def parse_invoice_json(df: DataFrame, col: str = "doc") -> DataFrame:
    """Parse a column of JSON invoice documents into the declared document struct.

    Returns the parsed columns plus ``_corrupt_record`` holding the raw text of
    documents that could not be parsed (NULL for good ones), ready for
    ``split_documents``.
    """
    body = StructType([f for f in document_schema().fields if f.name != CORRUPT])
    parsed = df.select(F.from_json(F.col(col), body, {"mode": "PERMISSIVE"}).alias("d"),
                       F.col(col).alias("_raw"))
    bad = F.col("d").isNull() | F.col("d.name").isNull()
    return parsed.select("d.*", F.when(bad, F.col("_raw")).alias(CORRUPT))


def split_documents(parsed: DataFrame):
    """Split parsed documents into ``(headers, lines, payments, rejects)``."""
    bad = F.col(CORRUPT).isNotNull() | F.col("name").isNull()
    good = parsed.where(~bad)
    rejects = parsed.where(bad).select(CORRUPT)
    headers = good.select(*schema("sales_invoice").fieldNames())
    lines = good.select(F.explode("items").alias("x")).select("x.*")
    payments = good.select(F.explode("payments").alias("x")).select("x.*")
    return headers, lines, payments, rejects
