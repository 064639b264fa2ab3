"""Readers for the input tables and writers for the job outputs."""

from leserkreis.sources.schemas import PERSON_SCHEMA, SURVEY_SCHEMA
from leserkreis.sources.tables import Tables, read_delimited, read_person, read_survey
from leserkreis.sources.sinks import read_backup, read_current, write_replace

__all__ = [
    "PERSON_SCHEMA",
    "SURVEY_SCHEMA",
    "Tables",
    "read_backup",
    "read_current",
    "read_delimited",
    "read_person",
    "read_survey",
    "write_replace",
]
