"""Message patterns of the servers' error logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_WITH_DIGIT = r"(?<![\p{L}\p{Nd}_])[\p{L}\p{Nd}_&&[^0-9]]*+[0-9][\p{L}\p{Nd}_]*+"


def message_pattern(text: Column | str) -> Column:
    """The message in lower case, with quoted names as `'?'`, words that hold a digit as `#`, and single blanks."""
    message = F.regexp_replace(F.lower(text), "'[^']*'", "'?'")
    message = F.regexp_replace(message, _WORD_WITH_DIGIT, "#")
    return F.trim(F.regexp_replace(message, r"(?U)\s+", " "))


def error_log_patterns(error_log: DataFrame) -> DataFrame:
    """How many lines of how many instances follow each message pattern, and when.

    A line exported with several snapshots, or several times, counts once.
    Lines are counted by instance first, so a message that the whole fleet
    logs doesn't end up in one task.
    """
    lines = error_log.select("instance_id", "log_date", "process_info", "text").distinct()
    by_instance = lines.groupBy(message_pattern("text").alias("pattern"), "instance_id").agg(
        F.count("*").alias("lines"), F.min("log_date").alias("first_seen"), F.max("log_date").alias("last_seen"))
    return by_instance.groupBy("pattern").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("instances"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
