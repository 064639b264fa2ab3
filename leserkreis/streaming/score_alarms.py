"""Alarms when the recommendation score of an organisation drops clearly below its usual level.

The survey feed is read as a stream. For every organisation the state holds two counts and the last 50 answers, however
long the feed runs. Answers are taken by arrival: within a micro-batch they are sorted by time of receipt, and later
files hold later arrivals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leserkreis.functions.codes import nps_class_counts
from leserkreis.operators import survey as S
from leserkreis.plans.survey_jobs import NPS_RANGE
from leserkreis.sources.staging import Staging
from leserkreis.sources.tables import Tables
from leserkreis.streaming.survey_stream import job_folders, read_feed, run_available

#: Answers that make up the recent score, answers from which on scores are compared, and the drop that raises an alarm.
RECENT, LEAST_ANSWERS, DROP = 50, 100, 20
EVENT = "org_name string, response_id long, started_at long, recent_score double, usual_score double, ended_at long"
#: Number and balance (promoters minus detractors) of all answers but the recent ones, the recent ones, and the alarm that is on.
STATE = "answers long, balance long, recent array<int>, alarm_id long, started_at long, recent_score double, usual_score double"


def watch_scores(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alarms of one organisation that start or end with new answers; an alarm that goes on is told once more when it ends."""
    rows = pd.concat(list(batches)).sort_values(["received", "response_id"])
    answers, balance, recent, *alarm = state.get if state.exists else (0, 0, [], None, None, None, None)
    votes = np.array([*recent, *rows["vote"]], np.int64)
    sums = np.concatenate([[0], np.cumsum(votes)])
    place = np.arange(len(recent) + 1, len(votes) + 1)  # number of votes up to each new answer
    before = np.maximum(place - RECENT, 0)
    usual_n, usual_sum, recent_sum = answers + before, balance + sums[before], sums[place] - sums[before]
    compared = usual_n + RECENT >= LEAST_ANSWERS
    recent_score, usual_score = 100 * recent_sum / RECENT, 100 * usual_sum / np.maximum(usual_n, 1)
    drops, recovers = compared & (recent_score <= usual_score - DROP), compared & (recent_score >= usual_score)
    events, told = [], alarm[0]
    for k in np.flatnonzero(drops | recovers):
        if alarm[0] is None and drops[k]:
            alarm = [int(rows["response_id"].iloc[k]), int(rows["received"].iloc[k]), float(recent_score[k]), float(usual_score[k])]
        elif alarm[0] is not None and recovers[k]:
            events.append((key[0], *alarm, int(rows["received"].iloc[k])))
            alarm = [None] * 4
    if alarm[0] is not None and alarm[0] != told:
        events.append((key[0], *alarm, None))
    old = max(len(votes) - RECENT, 0)
    state.update((answers + old, balance + int(sums[old]), votes[old:].tolist(), *alarm))
    names = [column.split()[0] for column in EVENT.split(", ")]
    yield pd.DataFrame(events, columns=names).astype({"response_id": "int64", "started_at": "int64", "ended_at": "Int64"})


def survey_score_alarms(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """One row per alarm: it starts where the score of the last 50 answers is at least 20 below the score of all before them.

    It ends where the recent score is back at the usual one (ended_at; NULL while it is on). Every response counts once per
    organisation whose customers it matches, responses without a match under the organisation NULL.
    """
    checkpoints, tables = job_folders(spark, "survey_score_alarms", data_dir, out_dir)
    numbers = S.customer_numbers(Tables(spark, data_dir).person()).where("org_name is not null").select("_key", "org_name").distinct()
    number = F.when(F.trim("Kundennr") != "", F.col("Kundennr"))
    answers = read_feed(spark, data_dir, files_per_batch=files_per_batch).where(F.col("NPS").between(*NPS_RANGE)).withColumn("Kundennr", number)
    matched = S.match_numbers(answers, Staging(spark, "numbers").keep(numbers)).dropDuplicates(["response_id", "org_name"])
    promoter, detractor = nps_class_counts(F.col("NPS"))
    votes = matched.select("org_name", "response_id", F.unix_micros("received_at").alias("received"), (promoter - detractor).alias("vote"))
    events = votes.groupBy("org_name").applyInPandasWithState(watch_scores, EVENT, STATE, "append", GroupStateTimeout.NoTimeout)
    run_available(events.writeStream.format("parquet").option("path", f"{tables}/events"), f"{checkpoints}/events")
    told = spark.read.schema(EVENT).parquet(f"{tables}/events")
    time = lambda column: F.timestamp_micros(column).alias(column)
    alarms = told.groupBy("org_name", "response_id", "started_at", "recent_score", "usual_score").agg(F.max("ended_at").alias("ended_at"))
    return alarms.select("org_name", "response_id", time("started_at"), "recent_score", "usual_score", time("ended_at"))
