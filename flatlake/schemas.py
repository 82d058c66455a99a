"""Declared schemas and fixed column lists of the two datasets.

The feed publishes untyped JSON; every reader in this package applies these
declarations instead of inferring types batch by batch, so a batch in which
every ``block`` happens to be numeric still yields strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw resale record fields, in the order the feed publishes them.
RESALE_TEXT_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range",
    "flat_model", "remaining_lease",
]
RESALE_RAW_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range",
    "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease",
    "resale_price",
]
RESALE_RAW_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("town", T.StringType()),
    T.StructField("flat_type", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("storey_range", T.StringType()),
    T.StructField("floor_area_sqm", T.DoubleType()),
    T.StructField("flat_model", T.StringType()),
    T.StructField("lease_commence_date", T.LongType()),
    T.StructField("remaining_lease", T.StringType()),
    T.StructField("resale_price", T.DoubleType()),
])

# Curated resale table columns, in table order.
RESALE_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range",
    "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease",
    "resale_price", "maturity", "region",
]
RESALE_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("town", T.StringType()),
    T.StructField("flat_type", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("storey_range", T.StringType()),
    T.StructField("floor_area_sqm", T.FloatType()),
    T.StructField("flat_model", T.StringType()),
    T.StructField("lease_commence_date", T.IntegerType()),
    T.StructField("remaining_lease", T.StringType()),
    T.StructField("resale_price", T.FloatType()),
    T.StructField("maturity", T.StringType()),
    T.StructField("region", T.StringType()),
])

# The resale table is clustered by these keys inside each month partition.
RESALE_CLUSTER_KEYS = ["town", "flat_model", "flat_type"]

# Rate columns kept by curation: the day and five published rates.
RATE_VALUE_COLUMNS = ["sora", "sora_index", "comp_1m_sora", "comp_3m_sora", "comp_6m_sora"]
RATE_KEPT_COLUMNS = ["end_of_day"] + RATE_VALUE_COLUMNS

# The 21 further columns of the rate feed that curation drops.
RATE_EXTRA_COLUMNS = [
    "aggregate_volume", "calculation_method", "commercial_bills_3m",
    "highest_transaction", "interbank_12m", "interbank_1m", "interbank_1w",
    "interbank_2m", "interbank_3m", "interbank_6m", "interbank_overnight",
    "lowest_transaction", "on_rmb_facility_rate", "preliminary",
    "published_date", "sgs_repo_overnight_rate", "sor_average",
    "standing_facility_borrow", "standing_facility_deposit", "usd_sibor_3m",
    "timestamp",
]
RATE_RAW_COLUMNS = RATE_KEPT_COLUMNS + RATE_EXTRA_COLUMNS
RATE_RAW_SCHEMA = T.StructType(
    [T.StructField("end_of_day", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in RATE_VALUE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in RATE_EXTRA_COLUMNS]
)

RATES_SCHEMA = T.StructType(
    [T.StructField("end_of_day", T.DateType())]
    + [T.StructField(c, T.FloatType()) for c in RATE_VALUE_COLUMNS]
)

# Feed page sizes: rows per request of the resale and rate feeds.
RESALE_PAGE_SIZE = 500
RATES_PAGE_SIZE = 100

# Value used when a town is not in the lookup, for maturity and region alike.
UNCATEGORIZED = "Uncategorized"
