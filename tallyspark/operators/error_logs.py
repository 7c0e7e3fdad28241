"""The web server's error log: from raw lines to typed rows and rejects.

Lines come in the same JSON export envelopes as access-log lines. Every step is narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.access_logs import envelopes
from tallyspark.operators.stages import staged
from tallyspark.sources.tables import ERROR_LOG

STDERR_PREFIX = "stderr/"

# date and time, [level], process#thread, then an optional *connection, and the message.
ERROR_LOG_PATTERN = (
    r"(?s)\A([0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) \[([A-Za-z]+)\] "
    r"([0-9]{1,18})#([0-9]{1,18}): (?:\*([0-9]{1,18}) )?(.*)\z"
)
CLIENT_MARK = ", client: "


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every nonblank line with the error-log columns, raw, payload and reason.

    reason is NULL for an accepted line, else bad_envelope, no_match, or bad_time for a date or
    time that does not exist.
    """
    found = envelopes(lines)
    found = staged(found, found.columns, matched=F.col("payload").rlike(ERROR_LOG_PATTERN))
    part = [F.when(F.col("matched"), F.regexp_extract("payload", ERROR_LOG_PATTERN, i)) for i in range(1, 7)]
    rows = staged(found, found.columns,
                  logged_at=F.try_to_timestamp(part[0], F.lit("yyyy/MM/dd HH:mm:ss")), level=part[1],
                  pid=part[2].cast("bigint"), tid=part[3].cast("bigint"),
                  connection=F.when(part[4] != "", part[4]).cast("bigint"), message=part[5])
    start = F.instr("message", CLIENT_MARK)
    client = F.when(start > 0, F.substring_index(
        F.substring("message", start + len(CLIENT_MARK), F.length("message")), ",", 1))
    reason = (F.when(F.col("problem").isNotNull(), "bad_envelope").when(~F.col("matched"), "no_match")
              .when(F.col("logged_at").isNull(), "bad_time"))
    return staged(rows, rows.columns, client=client, reason=reason)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*ERROR_LOG.names)
