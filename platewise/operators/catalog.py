"""Product catalog: first-seen vendor items, cleaning, the generated catalog,
enrichment of order lines, and the audit of the curated catalog.

Cleaning runs once per distinct raw value (a small dimension) and is joined
back, never once per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import clean_category, clean_item_name, variation_suffix as suffix_of
from platewise.operators.dedup import first_per_key, non_empty
from platewise.operators.vendors import toast_selections

VENDORS = ("doordash", "square", "toast")
FINDINGS = ("never_ordered", "not_in_source", "category_mismatch", "missing_from_catalog")


def doordash_first_seen_items(doordash_orders: DataFrame) -> DataFrame:
    """Name and category of each item id at its first occurrence in export order."""
    lines = doordash_orders.select(
        "export_file", "export_pos", F.posexplode(F.col("order_items")).alias("line_pos", "l")
    ).select(
        F.col("l.item_id").alias("item_id"),
        F.col("l.name").alias("name"),
        F.col("l.category").alias("category"),
        "export_file",
        "export_pos",
        "line_pos",
    )
    lines = lines.where(non_empty(F.col("item_id")))
    return first_per_key(lines, ["item_id"], ["export_file", "export_pos", "line_pos"]).select("item_id", "name", "category")


def toast_first_seen_items(toast_orders: DataFrame) -> DataFrame:
    """Name and category of each item guid at its first occurrence.

    Name: displayName when non-empty, else item.name, else ''. Category:
    itemGroup.name, or '' when missing. Selection place counts across checks
    in array order, which orders by check place then selection place.
    """
    sels = toast_orders.select(
        "export_file", "export_pos", F.posexplode(toast_selections(toast_orders)).alias("sel_pos", "s")
    ).select(
        F.col("s.item.guid").alias("item_guid"),
        F.coalesce(F.nullif(F.col("s.displayName"), F.lit("")), F.col("s.item.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("s.itemGroup.name"), F.lit("")).alias("category"),
        "export_file",
        "export_pos",
        "sel_pos",
    )
    sels = sels.where(non_empty(F.col("item_guid")))
    return first_per_key(sels, ["item_guid"], ["export_file", "export_pos", "sel_pos"]).select("item_guid", "name", "category")


def raw_item_names(square_catalog: DataFrame, doordash_orders: DataFrame, toast_orders: DataFrame) -> DataFrame:
    """Distinct non-null raw product names across the three vendors."""
    square = square_catalog.where(F.col("type") == "ITEM").select(F.col("item_data.name").alias("raw_name"))
    doordash = doordash_orders.select(F.explode(F.col("order_items.name")).alias("raw_name"))
    sels = toast_orders.select(F.explode(toast_selections(toast_orders)).alias("s"))
    toast = sels.select(F.col("s.displayName").alias("raw_name")).unionByName(sels.select(F.col("s.item.name").alias("raw_name")))
    return square.unionByName(doordash).unionByName(toast).where(F.col("raw_name").isNotNull()).distinct()


def clean_item_names(raw_names: DataFrame) -> DataFrame:
    return raw_names.select("raw_name", clean_item_name(F.col("raw_name")).alias("clean_name"))


def raw_categories(
    square_catalog: DataFrame, doordash_orders: DataFrame, toast_orders: DataFrame, item_catalog: DataFrame
) -> DataFrame:
    """Distinct raw category names (null included) across vendors and the curated catalog."""
    square = square_catalog.where(F.col("type") == "CATEGORY").select(F.col("category_data.name").alias("raw_category"))
    doordash = doordash_orders.select(F.explode(F.col("order_items.category")).alias("raw_category"))
    toast = toast_orders.select(F.explode(toast_selections(toast_orders)).alias("s")).select(
        F.col("s.itemGroup.name").alias("raw_category")
    )
    curated = item_catalog.select(F.col("category").alias("raw_category"))
    return square.unionByName(doordash).unionByName(toast).unionByName(curated).distinct()


def clean_categories(raw: DataFrame) -> DataFrame:
    return raw.select("raw_category", clean_category(F.col("raw_category")).alias("clean_category"))


def variation_suffixes(used_variations: DataFrame) -> DataFrame:
    """Cleaned item name plus size or piece-count suffix of each sold variation."""
    cleaned = used_variations.select(
        "variation_id", "variation_name", clean_item_name(F.col("item_name")).alias("clean_item_name")
    )
    suffix = suffix_of(F.col("variation_name"), F.col("clean_item_name"))
    return cleaned.select(
        "variation_id",
        "clean_item_name",
        suffix.alias("suffix"),
        F.concat(F.col("clean_item_name"), suffix).alias("full_name"),
    )


def build_item_catalog(
    doordash_first: DataFrame, toast_first: DataFrame, used_variations: DataFrame
) -> DataFrame:
    """The generated catalog: cleaned names and categories of every sold vendor item."""
    doordash = doordash_first.select(
        F.lit("doordash").alias("source_name"),
        F.col("item_id").alias("source_item_id"),
        clean_item_name(F.col("name")).alias("name"),
        clean_category(F.col("category")).alias("category"),
    )
    toast = toast_first.select(
        F.lit("toast").alias("source_name"),
        F.col("item_guid").alias("source_item_id"),
        clean_item_name(F.col("name")).alias("name"),
        clean_category(F.col("category")).alias("category"),
    )
    suffixed = variation_suffixes(used_variations).join(used_variations.select("variation_id", "category_name"), "variation_id")
    square = suffixed.select(
        F.lit("square").alias("source_name"),
        F.col("variation_id").alias("source_item_id"),
        F.col("full_name").alias("name"),
        clean_category(F.col("category_name")).alias("category"),
    )
    return doordash.unionByName(square).unionByName(toast)


def sold_catalog_keys(square_orders: DataFrame, doordash_orders: DataFrame, toast_orders: DataFrame) -> DataFrame:
    """Distinct (source_name, catalog_key) on any order line, empty keys excluded."""
    square = square_orders.select(F.lit("square").alias("source_name"), F.explode("line_items.catalog_object_id").alias("catalog_key"))
    doordash = doordash_orders.select(F.lit("doordash").alias("source_name"), F.explode("order_items.item_id").alias("catalog_key"))
    toast = toast_orders.select(F.lit("toast").alias("source_name"), F.explode(toast_selections(toast_orders)).alias("s")).select(
        "source_name", F.col("s.item.guid").alias("catalog_key")
    )
    keys = square.unionByName(doordash).unionByName(toast)
    return keys.where(non_empty(F.col("catalog_key"))).distinct()


def enrich(lines: DataFrame, curated: DataFrame, key: str = "catalog_key") -> DataFrame:
    """Attach curated item_name and category by (source_name, key).

    A miss gives '' and 'Unknown'; the vendor's own line name is never used.
    The curated catalog is a small dimension, so Spark broadcasts it when its
    size is under the broadcast threshold and falls back to a shuffle join
    otherwise.
    """
    cat = curated.select(
        "source_name",
        F.col("source_item_id").alias(key),
        F.col("name").alias("_name"),
        F.col("category").alias("_category"),
        F.lit(True).alias("_hit"),
    )
    joined = lines.join(cat, ["source_name", key], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumns(
        {
            "item_name": F.when(hit, F.col("_name")).otherwise(F.lit("")),
            "category": F.when(hit, F.col("_category")).otherwise(F.lit("Unknown")),
            "catalog_hit": hit,
        }
    ).drop("_name", "_category", "_hit")


def catalog_enrich(sold_keys: DataFrame, curated: DataFrame) -> DataFrame:
    return enrich(sold_keys, curated).select("source_name", "catalog_key", "item_name", "category")


def source_items(doordash_first: DataFrame, toast_first: DataFrame, flattened: DataFrame, used: DataFrame) -> DataFrame:
    """Vendor source items with cleaned category and whether each was sold."""
    sold = used.select("variation_id", F.lit(True).alias("sold"))
    square = flattened.join(sold, "variation_id", "left").select(
        F.lit("square").alias("source_name"),
        F.col("variation_id").alias("source_item_id"),
        clean_category(F.col("category_name")).alias("source_category"),
        F.coalesce(F.col("sold"), F.lit(False)).alias("sold"),
    )
    doordash = doordash_first.select(
        F.lit("doordash").alias("source_name"),
        F.col("item_id").alias("source_item_id"),
        clean_category(F.col("category")).alias("source_category"),
        F.lit(True).alias("sold"),
    )
    toast = toast_first.select(
        F.lit("toast").alias("source_name"),
        F.col("item_guid").alias("source_item_id"),
        clean_category(F.col("category")).alias("source_category"),
        F.lit(True).alias("sold"),
    )
    return doordash.unionByName(square).unionByName(toast)


def catalog_audit(curated: DataFrame, sources: DataFrame) -> DataFrame:
    """Drift findings between the curated catalog and vendor sources.

    Per curated entry, first match: a square entry not sold (never_ordered),
    an id missing from the vendor's source items (not_in_source), a non-empty
    curated category differing from the cleaned source category
    (category_mismatch). Per sold source item absent from the curated
    catalog: missing_from_catalog. Names are never compared.
    """
    cur = curated.select("source_name", "source_item_id", F.col("category").alias("catalog_category"), F.lit(True).alias("_cur"))
    src = sources.select("source_name", "source_item_id", "source_category", "sold", F.lit(True).alias("_src"))
    both = cur.join(src, ["source_name", "source_item_id"], "full_outer")
    in_cur = F.coalesce(F.col("_cur"), F.lit(False))
    in_src = F.coalesce(F.col("_src"), F.lit(False))
    sold = F.coalesce(F.col("sold"), F.lit(False))
    finding = (
        F.when(in_cur & (F.col("source_name") == "square") & ~sold, F.lit("never_ordered"))
        .when(in_cur & ~in_src, F.lit("not_in_source"))
        .when(
            in_cur & (F.col("catalog_category").isNotNull()) & (F.col("catalog_category") != "")
            & ~F.col("catalog_category").eqNullSafe(F.col("source_category")),
            F.lit("category_mismatch"),
        )
        .when(~in_cur & in_src & sold, F.lit("missing_from_catalog"))
    )
    out = both.select(
        "source_name",
        "source_item_id",
        finding.alias("finding"),
        F.when(in_cur, F.col("catalog_category")).alias("catalog_category"),
        F.when(in_src, F.col("source_category")).alias("source_category"),
    )
    return out.where(F.col("finding").isNotNull())


def _verdict(never: str, not_in: str, mismatch: str, missing: str):
    others = F.col(never) + F.col(not_in) + F.col(missing)
    return (
        F.when((others == 0) & (F.col(mismatch) == 0), F.lit("clean"))
        .when(others == 0, F.lit("category_errors_only"))
        .otherwise(F.lit("issues"))
    )


def catalog_summary(curated: DataFrame, findings: DataFrame) -> DataFrame:
    """Per vendor and overall: curated items, findings per kind, and a verdict."""
    spark = curated.sparkSession
    vendors = spark.createDataFrame([(v,) for v in VENDORS], "source_name string")
    items = curated.groupBy("source_name").agg(F.count(F.lit(1)).alias("catalog_items"))
    counts = findings.groupBy("source_name").agg(
        *[F.count_if(F.col("finding") == f).alias(f) for f in FINDINGS]
    )
    per_vendor = vendors.join(items, "source_name", "left").join(counts, "source_name", "left").fillna(
        0, subset=["catalog_items", *FINDINGS]
    )
    total = per_vendor.agg(
        F.lit(None).cast("string").alias("source_name"),
        F.sum("catalog_items").cast("long").alias("catalog_items"),
        *[F.sum(f).cast("long").alias(f) for f in FINDINGS],
    )
    both = per_vendor.select("source_name", "catalog_items", *FINDINGS).unionByName(total)
    return both.select(
        "source_name",
        F.col("catalog_items").cast("long"),
        *[F.col(f).cast("long") for f in FINDINGS],
        _verdict(*FINDINGS).alias("verdict"),
    )


def catalog_coverage(lines: DataFrame) -> DataFrame:
    """Per vendor: order lines, those without a curated entry, and their share."""
    agg = lines.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("catalog_hit")).alias("unmatched_lines"),
    )
    return agg.withColumn("unmatched_share", (F.col("unmatched_lines") / F.col("lines")).cast("double"))


# Accented Latin letters of menus and the plain letters they stand for.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿāăąćčďēęěğīıłńňōőřśšşťūůűźżž"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyyaaaccdeeegiilnnoorssstuuuzzz"


def product_key(clean_name) -> F.Column:
    """Vendor-neutral product key of a cleaned name: lower case without accents, letters and digits only.

    'French Fries Large' and 'Large French fries' differ, which is intended:
    word order carries the size in the cleaned names.
    """
    return F.translate(F.regexp_replace(F.lower(clean_name), r"(?U)[^\p{L}\p{N}]+", ""), ACCENTED, PLAIN)


def cross_vendor_item_match(generated: DataFrame, curated: DataFrame) -> DataFrame:
    """Group vendor items that denote the same product across vendors.

    Items are the sold vendor items of the generated catalog; each takes the
    curated name when the curated catalog has one (curation wins over the
    rule-based cleaning), else its cleaned name. Items whose names reduce to
    the same product key form one product. One row per product key with the
    vendors present, the item count and the member items.
    """
    named = generated.join(
        curated.select("source_name", "source_item_id", F.col("name").alias("curated_name")),
        ["source_name", "source_item_id"],
        "left",
    ).withColumn("product_name", F.coalesce(F.nullif(F.col("curated_name"), F.lit("")), F.col("name")))
    keyed = named.withColumn("product_key", product_key(F.col("product_name"))).where(F.col("product_key") != "")
    return keyed.groupBy("product_key").agg(
        F.min("product_name").alias("product_name"),
        F.array_sort(F.collect_set("source_name")).alias("vendors"),
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_list(F.struct("source_name", "source_item_id", "category"))).alias("items"),
    ).withColumn("n_vendors", F.size("vendors"))


class CatalogSources:
    """The catalog-side frames of one set of exports: first-seen vendor items, the
    flattened square catalog, sold variations, source items and the generated catalog."""

    def __init__(self, exports, curated: DataFrame):
        from platewise.sources.catalogs import square_catalog_flatten, square_used_variations

        self.curated = curated
        self.doordash_first = doordash_first_seen_items(exports["doordash_orders"])
        self.toast_first = toast_first_seen_items(exports["toast_orders"])
        self.flattened = square_catalog_flatten(exports["square_catalog"])
        self.used = square_used_variations(self.flattened, exports["square_orders"])
        self.sources = source_items(self.doordash_first, self.toast_first, self.flattened, self.used)
        self.generated = build_item_catalog(self.doordash_first, self.toast_first, self.used)

    def audit(self) -> DataFrame:
        return catalog_audit(self.curated, self.sources)
