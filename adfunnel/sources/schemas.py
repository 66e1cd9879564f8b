"""Declared schemas of the input tables. CSV columns are matched by position."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from adfunnel.domain import ACTIONS, PROFILE_FIELDS, ItemKind

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
FACTORS = ArrayType(FloatType())


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "behavior_log": _schema(
        user_id=LONG, time_stamp=LONG, btag=TEXT, cate_id=LONG, brand_id=LONG
    ),
    "raw_sample": _schema(
        user_id=LONG, time_stamp=LONG, adgroup_id=LONG, pid=TEXT, nonclk=INT, clk=INT
    ),
    "ad_feature": _schema(
        adgroup_id=LONG,
        cate_id=LONG,
        campaign_id=LONG,
        customer_id=LONG,
        brand_id=LONG,
        price=FloatType(),
    ),
    "user_profile": _schema(user_id=LONG, **dict.fromkeys(PROFILE_FIELDS, INT)),
    "landing_lines": _schema(
        delivery_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT
    ),
    "ad_requests": _schema(
        request_id=LONG,
        time_stamp=LONG,
        user_id=LONG,
        pid=TEXT,
        menu_text=TEXT,
        n_text=TEXT,
    ),
    "feature_writes": _schema(
        write_id=LONG, time_stamp=LONG, adgroup_id=LONG, user_id=LONG, doc=TEXT
    ),
    "recall_sets": _schema(user_id=LONG, adgroup_id=LONG),
    "releases": _schema(release_id=LONG, time_stamp=LONG, model_id=LONG),
    "release_sets": _schema(user_id=LONG, adgroup_id=LONG, release_id=LONG),
    "user_factors": _schema(user_id=LONG, cate_vec=FACTORS, brand_vec=FACTORS),
    "cate_factors": _schema(cate_id=LONG, vec=FACTORS),
    "brand_factors": _schema(brand_id=LONG, vec=FACTORS),
    "ctr_models": _schema(
        model_id=LONG, intercept=DoubleType(), weights=ArrayType(DoubleType())
    ),
}

# Tables delivered as CSV files named <table>.csv.
DELIVERED_TABLES = ("behavior_log", "raw_sample", "ad_feature", "user_profile")


def count_schema(kind: ItemKind) -> StructType:
    """Return the schema of the action counts table for an item kind."""
    return _schema(**dict.fromkeys(("user_id", kind.id_column, *ACTIONS), LONG))
