"""Catalog jobs that write: the generated catalog and the verification report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.catalog import catalog_summary
from platewise.session import fresh_dir
from platewise.sources.documents import read_catalog_document, write_catalog_document


def write_generated_catalog(spark: SparkSession, generated: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write the generated catalog as UTF-8 JSON lines, one folder per vendor.

    The output goes to a new folder, so the curated catalog is never
    overwritten. Returns the catalog read back from the written files.
    """
    path = out_path or fresh_dir(spark, "generated-catalog")
    generated.write.mode("errorifexists").option("encoding", "UTF-8").partitionBy("source_name").json(path)
    back = spark.read.schema("source_item_id STRING, name STRING, category STRING, source_name STRING").json(path)
    return back.select("source_name", "source_item_id", "name", "category")


def write_verification(spark: SparkSession, curated: DataFrame, findings: DataFrame, out_path: str | None = None) -> DataFrame:
    """Write the audit findings and the per-vendor summary with its verdict.

    Returns the written findings (source_name, source_item_id, finding).
    """
    path = out_path or fresh_dir(spark, "catalog-verification")
    findings.write.mode("errorifexists").parquet(f"{path}/findings")
    written = spark.read.parquet(f"{path}/findings")
    catalog_summary(curated, written).write.mode("errorifexists").parquet(f"{path}/summary")
    return written.select("source_name", "source_item_id", "finding")


def update_catalog(spark: SparkSession, document: str, generated: DataFrame, out_path: str | None = None) -> DataFrame:
    """Add sold items that the curated catalog lacks, and return (source_name, source_item_id, name, category, change).

    ``document`` is the folder or file of the curated catalog. Its entries stay as they
    are, notes too: 'kept' if still sold, 'stale' if not; 'added' ones come from
    ``generated``. The updated catalog goes to a new folder as a document of the same form.
    """
    path = out_path or fresh_dir(spark, "updated-catalog")
    key = ["source_name", "source_item_id"]
    curated = read_catalog_document(spark, document)
    sold = generated.select(*key, F.struct("name", "category").alias("sold"))
    both = curated.withColumn("curated", F.lit(True)).join(sold, key, "full")
    change = F.when(F.col("curated").isNull(), "added").when(F.col("sold").isNull(), "stale").otherwise("kept")
    added = F.col("curated").isNull()
    updated = both.select(
        *key,
        F.when(added, F.col("sold.name")).otherwise(F.col("name")).alias("name"),
        F.when(added, F.col("sold.category")).otherwise(F.col("category")).alias("category"),
        "note",
        change.alias("change"),
    )
    updated.write.mode("errorifexists").parquet(f"{path}/entries")
    written = spark.read.parquet(f"{path}/entries")
    write_catalog_document(written, f"{path}/document")
    return written.where("note is null").select(*key, "name", "category", "change")
