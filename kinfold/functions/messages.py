"""Parsing of the free-text messages that archive runs write to a log table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAME_PATTERN = "([a-z_]+)"
_NUMBER_PATTERN = "([0-9]{1,9})"

# One regex per event type. Patterns are anchored, so partial messages do not match.
EVENT_PATTERNS = {
    "started": rf"\Astarted master={_NAME_PATTERN}\z",
    "no_path": rf"\Ano path from={_NAME_PATTERN} to={_NAME_PATTERN}\z",
    "copied": rf"\Acopied table={_NAME_PATTERN} rows={_NUMBER_PATTERN} ms={_NUMBER_PATTERN}\z",
    "removed": rf"\Aremoved table={_NAME_PATTERN} rows={_NUMBER_PATTERN}\z",
    "finished": r"\Afinished\z",
    "failed": rf"\Afailed code={_NUMBER_PATTERN} ",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace `logmessage` with parsed `event`, `master_table`, `table_name`, `n_rows` and `ms` columns.

    Unrecognised and truncated messages are kept with a null event. Supports streaming DataFrames.
    """
    text = F.col("logmessage")

    def extract_field(**group_by_event: int) -> Column:
        matches = [
            F.regexp_extract(text, EVENT_PATTERNS[event], group)
            for event, group in group_by_event.items()
        ]
        return F.nullif(F.concat(*matches), F.lit(""))

    return messages.withColumns(
        {
            "event": F.coalesce(
                *(
                    F.when(text.rlike(pattern), event)
                    for event, pattern in EVENT_PATTERNS.items()
                )
            ),
            "master_table": extract_field(started=1, no_path=1),
            "table_name": extract_field(no_path=2, copied=1, removed=1),
            "n_rows": extract_field(copied=2, removed=2).try_cast("bigint"),
            "ms": extract_field(copied=3).try_cast("bigint"),
        }
    ).drop("logmessage")


def distinct_events(messages: DataFrame, event: str) -> DataFrame:
    """Parse the messages of one event type and deduplicate redeliveries."""
    return parse_messages(
        messages.filter(F.col("logmessage").rlike(EVENT_PATTERNS[event]))
    ).distinct()
