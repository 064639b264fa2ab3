"""Declared schemas of the nested subscriber snapshot and of the survey feed."""

from pyspark.sql import types as T

CONTRACT = T.StructType(
    [
        T.StructField("start_dtz", T.TimestampType()),
        T.StructField("end_dtz", T.TimestampType()),
        T.StructField("medium", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

REFERENCE = T.StructType(
    [
        T.StructField("system", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)

PRODUCT_USAGE = T.StructType(
    [
        T.StructField("medium", T.StringType()),
        T.StructField("last_usage", T.TimestampType()),
    ]
)

RESIDENTIAL_UNIT = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("id", "street", "house_number", "postcode", "town", "country")]
)

RECIPIENT = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("first_name", "last_name", "salutation", "company")]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("master_uid", T.LongType()),
        T.StructField("org_name", T.StringType()),
        T.StructField("sub", T.ArrayType(CONTRACT)),
        T.StructField("reference", T.ArrayType(REFERENCE)),
        T.StructField("product_usage", T.ArrayType(PRODUCT_USAGE)),
        T.StructField(
            "postal_address",
            T.StructType(
                [
                    T.StructField("residential_unit", RESIDENTIAL_UNIT),
                    T.StructField("recipient", RECIPIENT),
                ]
            ),
        ),
    ]
)

# Survey answers in the order the survey tables list them.
NPS_TEXT_COLUMNS = ("NPS_POS_ZUS", "NPS_NEG_ZUS")
ANSWER_COLUMNS = (
    "NPS", "NPS_POS_ZUS", "NPS_NEG_ZUS", "SEX", "ALTER",
    "KINDER_HH_01", "KINDER_HH_02", "KINDER_HH_03", "KINDER_HH_04", "KINDER_HH_99",
    "BEW_GES", "BEW_ASP_01", "BEW_ASP_06", "BEW_ASP_08", "BEW_ASP_09", "BEW_ASP_10", "BEW_ASP_11",
    "BEW_ASP_12", "BEW_ASP_04", "BEW_ASP_14",
    "ABO_VERL", "ABO_VERL_ZUS",
    "KANAL_WUNSCH_01", "KANAL_WUNSCH_02", "KANAL_WUNSCH_03", "KANAL_WUNSCH_04", "KANAL_WUNSCH_05",
    "KANAL_WUNSCH_06", "KANAL_WUNSCH_07", "KANAL_WUNSCH_08", "KANAL_WUNSCH_99", "KANAL_WUNSCH_ZUS",
)
FREE_TEXT_COLUMNS = ("NPS_POS_ZUS", "NPS_NEG_ZUS", "ABO_VERL_ZUS", "KANAL_WUNSCH_ZUS")

SURVEY_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("Kundennr", T.StringType())]
    + [
        T.StructField(name, T.StringType() if name in FREE_TEXT_COLUMNS else T.IntegerType())
        for name in ANSWER_COLUMNS
    ]
    + [T.StructField("submitted_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())]
)
