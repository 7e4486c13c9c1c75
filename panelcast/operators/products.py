"""Pack-level product master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
)

from panelcast.columns import SKU_DESCRIPTION_COLUMNS
from panelcast.functions.numeric import sum_or_zero
from panelcast.functions.text import pad_pack_code, trim_end, strip_owner_suffix
from panelcast.operators.joins import join_skewed, bloom_prefilter, union_all
from panelcast.sources.schemas import AUDIT_ATTRIBUTE_COLUMNS

# Placeholders for an unbranded product in the feeds and for a null molecule name in a label.
NO_BRAND = "无"
UNNAMED_MOLECULE = "NA"

MASTER_ATTRIBUTES = [
    "corp_id",
    "corp_desc",
    "mnf_type",
    "mnftype_desc",
    "mnf_desc",
    "atc4_code",
    "nfc123_code",
    "prd_desc",
    "pck_desc",
    "molecule_desc",
]


def get_sku_aliases(sku_lookup: DataFrame) -> DataFrame:
    """Return the distinct pairs of SKU description, normalised to match the feeds, and padded ``pack_id``."""
    normalised_columns = {
        "prd_desc": coalesce("prd_desc", lit(NO_BRAND)),
        "pack_id": pad_pack_code("pack_id"),
    }
    return (
        sku_lookup.withColumns(normalised_columns)
        .select(*SKU_DESCRIPTION_COLUMNS, "pack_id")
        .distinct()
    )


def build_molecule_labels(pack_molecules: DataFrame) -> DataFrame:
    """Build one label per pack by concatenating its sorted molecule names, e.g. ``A+A+B+NA``."""
    return build_labels_from_counts(
        pack_molecules.withColumns(
            {"pack_id": pad_pack_code("pack_id"), "count": lit(1)}
        )
    )


def build_labels_from_counts(molecule_counts: DataFrame) -> DataFrame:
    """Build molecule labels from rows with an occurrence ``count``. Only each pack's distinct names are collected."""
    name_counts = molecule_counts.groupBy("pack_id", "molecule_desc").agg(
        F.sum("count").alias("count")
    )
    name = coalesce("molecule_desc", lit(UNNAMED_MOLECULE))
    repeated_name = concat(
        name, repeat(concat(lit("+"), name), (col("count") - 1).cast("int"))
    )
    label_parts = sort_array(
        collect_list(struct(isnull("molecule_desc"), name, repeated_name.alias("run")))
    )
    return name_counts.groupBy("pack_id").agg(
        array_join(label_parts["run"], "+").alias("molecule_desc")
    )


def prefilter_pack_molecules(pack_molecules: DataFrame, packs: DataFrame) -> DataFrame:
    """Prefilter molecule rows to ``packs`` with a Bloom filter. A few false positives may remain."""
    return bloom_prefilter(
        pack_molecules.withColumn("pack_id", pad_pack_code("pack_id")),
        packs,
        ["pack_id"],
    )


def label_keys(labels: DataFrame) -> DataFrame:
    """Replace each label with a surrogate key, its smallest pack code, to avoid carrying long strings on every row."""
    surrogate_keys = labels.groupBy("molecule_desc").agg(
        F.min(coalesce("pack_id", lit(""))).alias("key")
    )
    return join_skewed(labels, surrogate_keys, ["molecule_desc"]).select(
        "pack_id", col("key").alias("molecule_desc")
    )


def filter_by_packs(lookup: DataFrame, packs: DataFrame) -> DataFrame:
    """Return the lookup rows whose code, after padding, matches a ``pack_id`` in ``packs``."""
    return lookup.join(
        packs.select(col("pack_id").alias("used")),
        pad_pack_code("pack_id") == col("used"),
        "left_semi",
    )


def get_distinct_pack_values(pack_reference: DataFrame, column: str) -> DataFrame:
    """Return the distinct pairs of padded ``pack_id`` and ``column`` from the pack reference table."""
    with_pack_id = pack_reference.filter(isnotnull("pack_id"))
    return with_pack_id.select(
        pad_pack_code("pack_id").alias("pack_id"), column
    ).distinct()


def deduplicate_packs(pack_reference: DataFrame) -> DataFrame:
    """Pad the pack codes and deduplicate the reference table. ``source_rows`` counts the input rows per output row."""
    padded = pack_reference.withColumn("pack_id", pad_pack_code("pack_id"))
    return padded.groupBy(*padded.columns).agg(count("*").alias("source_rows"))


def product_master(audit: DataFrame, pack_reference: DataFrame) -> DataFrame:
    """Return each pack's owner, manufacturer, ATC class, dosage form and descriptions.

    Packs with conflicting source values have multiple rows.
    """
    attributes = (
        audit.filter(isnotnull("pack_id")).select(*AUDIT_ATTRIBUTE_COLUMNS).distinct()
    )
    dosage_forms = get_distinct_pack_values(pack_reference, "nfc123_code")
    return attributes.join(dosage_forms, "pack_id", "left").select(
        "pack_id", *MASTER_ATTRIBUTES
    )


def build_product_catalogue(master: DataFrame, pack_reference: DataFrame) -> DataFrame:
    """Return the product attributes used in the delivery, plus ``pack_size``.

    Each pack has one row per combination of its master records, local names and pack sizes.
    """
    attributes = master.select(
        "pack_id",
        substring("atc4_code", 1, 4).alias("atc3"),
        "molecule_desc",
        trim_end(strip_owner_suffix("prd_desc")).alias("prod_desc_en"),
        "pck_desc",
        "corp_desc",
    )
    local_names = get_distinct_pack_values(
        pack_reference, "local_name"
    ).withColumnRenamed("local_name", "prod_desc_cn")
    return attributes.join(
        local_names.join(
            get_distinct_pack_values(pack_reference, "pack_size"), "pack_id"
        ),
        "pack_id",
        "full",
    )


def compute_market_pack_coverage(
    market_packs: DataFrame, lookups: dict[str, DataFrame], observed: DataFrame
) -> DataFrame:
    """Return each market pack's observed outlet count and sales, with a presence flag for each of ``lookups``."""
    lookup_entries = union_all(
        lookup.select("pack_id", lit(flag).alias("flag"))
        for flag, lookup in lookups.items()
    )
    outlet_sales = observed.groupBy("pack_id", "pchc").agg(
        F.sum("sales").alias("sales")
    )
    coverage_rows = union_all(
        [
            market_packs.select("pack_id"),
            lookup_entries.join(market_packs, "pack_id", "left_semi"),
            outlet_sales,
        ]
    )
    return coverage_rows.groupBy("pack_id").agg(
        *[bool_or(col("flag").eqNullSafe(flag)).alias(flag) for flag in lookups],
        count("pchc").alias("outlets"),
        sum_or_zero("sales").alias("sales"),
    )
