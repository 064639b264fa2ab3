"""Survey feed as a stream: ingest clean responses, match them to customers, count daily NPS.

The feed is parquet with the declared survey schema, one file or a folder of many, read as a file stream. Each job
keeps its progress in a checkpoint beside its table; stopping and restarting, also in a new process, resumes from
the last committed micro-batch. Tables are written with Spark's file sink, which records committed batches in
its own log, so a replayed batch never adds rows twice. De-duplication keeps every seen response_id in the
stream's state without a watermark, so a file that arrives out of order never loses rows; the RocksDB state
store keeps that state on disk, not in executor memory.
"""

from __future__ import annotations

import datetime as dt

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from leserkreis.functions.codes import utc_date
from leserkreis.operators import profile as P
from leserkreis.operators import survey as S
from leserkreis.plans.common import REPORT_DATE
from leserkreis.plans.survey_jobs import has_problem, problem_labels
from leserkreis.session import JOB_CONF, table_folder
from leserkreis.sources.schemas import SURVEY_SCHEMA
from leserkreis.sources.sinks import read_current, write_replace
from leserkreis.sources.staging import Staging
from leserkreis.sources.tables import Tables, read_survey

# A response counts for its submission day when it arrives before the start of the eighth day after it.
ACCEPT_DAYS = 8


def job_folders(spark: SparkSession, job: str, source: str, out_dir: str | None) -> tuple[str, str]:
    """(checkpoint folder, table folder) of a job, distinct per source so that feeds never mix.

    A checkpoint without its table, or a table without its checkpoint, would lose or double rows, so one
    folder holds both.
    """
    root = f"{table_folder(spark, out_dir)}/{job}-{xxhash.xxh64_hexdigest(source)[:12]}"
    return f"{root}/checkpoints", root


def read_feed(spark: SparkSession, folder: str, files: str = "survey_responses*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """The feed in `folder` as a stream: all files whose names match, and all files in folders that match.

    Fails where a file lacks a declared column or has it with another type. Only the files' schemas are read
    for that.
    """
    path = f"{folder.rstrip('/')}/{files}"
    for file in spark.read.schema(SURVEY_SCHEMA).parquet(path).inputFiles():
        read_survey(spark, file)
    reader = spark.readStream.schema(SURVEY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def once_per_response(feed: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a response_id, however late they come."""
    return feed.dropDuplicates(["response_id"])


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` on the next call."""
    spark = SparkSession.getActiveSession()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", JOB_CONF["spark.sql.streaming.stateStore.providerClass"])
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def survey_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean responses fed from the survey stream, each response once.

    Invalid ones go to a part of the same table, `quarantined=true`, with their problems. A late response is a valid one.
    """
    checkpoints, tables = job_folders(spark, "survey_feed_ingest", data_dir, out_dir)
    responses = once_per_response(read_feed(spark, data_dir))
    problems = F.filter(problem_labels(responses), lambda p: p.isNotNull())
    judged = responses.withColumns({"problems": problems, "quarantined": has_problem(responses, ignore="late")})
    writer = judged.writeStream.format("parquet").partitionBy("quarantined").option("path", f"{tables}/responses")
    run_available(writer, f"{checkpoints}/responses")
    schema = StructType([*SURVEY_SCHEMA, StructField("quarantined", BooleanType())])
    return spark.read.schema(schema).parquet(f"{tables}/responses").where("not quarantined").drop("quarantined")


def survey_delta_stream(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE, out_dir: str | None = None) -> DataFrame:
    """Append newly arriving responses, matched to customers and profiles, to the streaming delta table.

    The customer side (numbers, usage profile, age classes) is static: the usage profile is computed once per
    run, and each micro-batch is matched to it with the same join as the batch refresh.
    """
    t = Tables(spark, data_dir)
    checkpoints, tables = job_folders(spark, "survey_delta_stream", data_dir, out_dir)
    person = t.person()
    responses = once_per_response(read_feed(spark, data_dir))
    profile = Staging(spark, "usage-profile").keep(P.profile_with_usage(person, as_of))
    delta = S.survey_delta(responses, person, profile, t.read("age_classes"), keep_response_id=True)
    out = delta.select(*S.DELTA_COLUMNS, "response_id")
    run_available(out.writeStream.format("parquet").option("path", f"{tables}/delta"), f"{checkpoints}/delta")
    return spark.read.parquet(f"{tables}/delta").select(*S.DELTA_COLUMNS, "response_id")


def survey_daily_nps_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running daily NPS counts; responses arriving more than seven days late count as late_dropped.

    The counts per submission day are kept in the stream's state; after every micro-batch the complete
    day table is written as a new version of the output table.
    """
    checkpoints, tables = job_folders(spark, "survey_daily_nps_stream", data_dir, out_dir)
    responses = once_per_response(read_feed(spark, data_dir)).where(F.col("NPS").isNotNull())
    day = utc_date(F.col("submitted_at"))
    on_time = F.col("received_at") < F.timestamp_seconds((F.unix_date(day) + ACCEPT_DAYS) * F.lit(86400))
    counts = (
        responses.withColumn("submit_date", day)
        .withColumn("_ok", on_time)
        .groupBy("submit_date")
        .agg(
            F.count(F.when(F.col("_ok"), 1)).alias("responses"),
            F.count(F.when(F.col("_ok") & F.col("NPS").between(9, 10), 1)).alias("promoters"),
            F.count(F.when(F.col("_ok") & F.col("NPS").between(0, 6), 1)).alias("detractors"),
            F.count(F.when(~F.col("_ok"), 1)).alias("late_dropped"),
        )
    )
    path = f"{tables}/daily_nps"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_replace(batch, path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{checkpoints}/daily_nps")
    return read_current(spark, path)
