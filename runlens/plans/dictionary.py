"""The logs' data dictionary: what each field means, whether it is required, and how often it is empty.

Descriptions are stored as comments of the nested fields of two catalog tables
over the logs, so that every tool that reads the catalog shows them; the
dictionary is read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONAL = {"Event.Description", "Event.EndDateTime", "Event.Traceback", "Details"}

INIT_DESCRIPTIONS = {
    "Id": "The pipeline ID.",
    "Name": "The pipeline name",
    "Version": "The pipeline version",
    "StartDate": "The start of the date range.",
    "EndDate": "The end of the date range.",
    "CurrentDateTime": "The time when initialization happen.",
    "Event.Name": "The name of the event.",
    "Event.Description": "A description of a event.",
    "Event.Status": "The status of the event.",
    "Event.Traceback": "Message to user.",
    "Details": "Details in JSON format.",
}
EXEC_DESCRIPTIONS = INIT_DESCRIPTIONS | {
    "CurrentDateTime": "The time when execution happen.",
    "Event.Status": "Event Status",
}


def described(record: T.StructType, texts: dict[str, str], above: str = "") -> T.StructType:
    """The record type with the texts as comments of its fields, nested ones by their path."""
    fields = []
    for f in record.fields:
        path = above + f.name
        kind = described(f.dataType, texts, f"{path}.") if isinstance(f.dataType, T.StructType) else f.dataType
        fields.append(T.StructField(f.name, kind, f.nullable, {"comment": texts[path]} if path in texts else {}))
    return T.StructType(fields)


def document_log(spark: SparkSession, table: str, path: str, schema: T.StructType, texts: dict[str, str]) -> None:
    """Show the log at ``path`` as a catalog table whose fields carry their descriptions; the log stays as it is."""
    fields = [T.StructField(f.name, described(f.dataType, texts) if f.name == "StructField" else f.dataType) for f in schema.fields]
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # an entry over files, which it leaves alone
    spark.catalog.createTable(table, path=path, source="parquet", schema=T.StructType(fields))


def data_dictionary(log: DataFrame, name: str) -> DataFrame:
    """One row per field of the log's records, with its stored description and its NULLs, from one scan."""
    found: list[tuple[str, str | None]] = []

    def collect(record: T.StructType, above: str) -> None:
        for f in record.fields:
            found.append((above + f.name, f.metadata.get("comment")))
            if isinstance(f.dataType, T.StructType):
                collect(f.dataType, f"{above}{f.name}.")

    collect(log.schema["StructField"].dataType, "")
    counts = log.agg(F.count("*").alias("rows"), F.array(*[F.count_if(F.col(f"StructField.{path}").isNull())
                                                           for path, _ in found]).alias("nulls"))
    rows = F.array(*[F.struct(F.lit(path).alias("field"), F.lit(path not in OPTIONAL).alias("required"),
                              F.lit(text).cast("string").alias("description"), F.col("nulls")[i].alias("nulls"))
                     for i, (path, text) in enumerate(found)])
    return counts.select("rows", F.explode(rows).alias("f")).select(
        F.lit(name).alias("log"), "f.field", "f.required", "f.description", "rows", "f.nulls")
