"""Column groups shared across tables."""

LOCATION_COLUMNS = ["province", "city", "district"]
PERIOD_COLUMNS = ["yr", "ym", "qtr"]

# Identifies an outlet within a market. Column order matters: Spark sorts fastest on a high-cardinality leading key.
OUTLET_KEY = ["pchc", "mkt"]
SEGMENT_KEY = ["mkt", "seg"]
# The grain at which ratio estimates are fitted.
FIT_KEY = ["qtr", "pack_id", *SEGMENT_KEY]

FACT_COLUMNS = [*PERIOD_COLUMNS, *LOCATION_COLUMNS, "pchc", "pack_id", "units", "sales"]
STANDARD_FEED_COLUMNS = [
    *PERIOD_COLUMNS,
    *LOCATION_COLUMNS,
    "hospital",
    "pchc",
    "pack_id",
    "units",
    "sales",
]

# Columns that describe a product in the province feed.
SKU_DESCRIPTION_COLUMNS = [
    "molecule_desc",
    "prd_desc",
    "spec",
    "dosage",
    "pack",
    "mnf_desc",
]

DELIVERY_KEY = ["pack_id", "channel", "province", "city", "qtr", "mkt"]
PACK_ATTRIBUTES = [
    "atc3",
    "molecule_desc",
    "prod_desc_en",
    "prod_desc_cn",
    "pck_desc",
    "corp_desc",
]
MEASURE_COLUMNS = ["sales", "units", "dosage_units"]
DELIVERY_DIMENSIONS = [
    "pack_id",
    "channel",
    "province",
    "city",
    "qtr",
    "atc3",
    "mkt",
    *PACK_ATTRIBUTES[1:],
]
DELIVERY_COLUMNS = [*DELIVERY_DIMENSIONS, *MEASURE_COLUMNS]
