"""Readers for the input tables.

All inputs are parquet tables in one folder, one ``<name>.parquet`` per table. The nested subscriber
snapshot and the survey feed are read with their declared schemas and fail when the files disagree, so a
changed upstream export stops the job instead of silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leserkreis.sources.schemas import PERSON_SCHEMA, SURVEY_SCHEMA


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType))
    return dtype


def _read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read ``path`` and check that the file schema carries every declared field with its declared type."""
    found = spark.read.parquet(path)
    have = {f.name: _strip_nullability(f.dataType) for f in found.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != _strip_nullability(field.dataType):
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, found {have[field.name].simpleString()}")
    if problems:
        raise ValueError(f"{what} at {path} does not match its declared schema: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_person(spark: SparkSession, path: str) -> DataFrame:
    """The nested subscriber snapshot with its declared schema (fails on a mismatch)."""
    return _read_declared(spark, path, PERSON_SCHEMA, "person")


def read_survey(spark: SparkSession, path: str) -> DataFrame:
    """The survey feed with its declared schema (fails on a mismatch)."""
    return _read_declared(spark, path, SURVEY_SCHEMA, "survey_responses")


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ";"
) -> DataFrame:
    """A delimited text export with a header line, as study institutes deliver them.

    With ``schema`` the columns are typed as declared; without it the types are inferred (one extra pass).
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


class Tables:
    """The input tables of one data folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def person(self) -> DataFrame:
        return read_person(self.spark, self.path("person"))

    def survey(self) -> DataFrame:
        return read_survey(self.spark, self.path("survey_responses"))
