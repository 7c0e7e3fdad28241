"""Column expressions for JSON-wrapped nginx access-log lines.

Everything here is a built-in Spark expression (regex, variant JSON, make_timestamp), so
parsing runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The access-log line grammar: address, user, [time], "method url protocol", status, bytes,
# "referer", "agent", "gzip ratio". (?U) makes \s and \S cover Unicode white space; \z with
# an optional \n allows exactly one final newline (and never a final \r\n).
ACCESS_LOG_PATTERN = (
    r'(?U)\A(\S*) - (\S*)\s?- \[([^\]]*)\] "(\S*) (\S*) (\S*)" (\S*) (\S*) '
    r'"([^"]*)" "([^"]*)" "([^"]*)"\n?\z'
)

# Names of the pattern's 11 groups, in order.
FIELD_NAMES = (
    "remote_addr", "remote_user", "time_text", "http_method", "request_url", "http_protocol",
    "status_text", "bytes_text", "http_referer", "http_user_agent", "gzip_ratio",
)

# A base-10 integer: optional sign, then ASCII digits (range is checked by the cast).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# day/Mon/year:hour:minute:second offset, where offset is Z, +HHMM or +HH:MM.
TIME_PATTERN = (
    r"\A([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) "
    r"(Z|([+-])([0-9]{2}):?([0-5][0-9]))\z"
)

# English month abbreviations, January first.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Closing element appended when checking that an envelope holds exactly one JSON value:
# the line is parsed as the array [line, END_MARK], which only succeeds with the mark as the
# second and last element when the line is a single complete value.
END_MARK = "\u0000tallyspark-end"

# Envelope problems, in the order they are tested.
ENVELOPE_PROBLEMS = ("invalid_utf8", "invalid_json", "no_payload", "payload_not_string")

# Reasons a nonblank line is rejected, in the order they are tested.
REJECT_REASONS = ("bad_envelope", "no_match", "bad_status", "bad_bytes", "bad_time")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decoded_text(line: Column | str) -> Column:
    """The bytes as a string when they are valid UTF-8, else NULL; nothing is trimmed."""
    text = _c(line).cast("string")
    return F.when(F.call_function("is_valid_utf8", text), text)


def utf8_ok(line: Column | str) -> Column:
    return F.call_function("is_valid_utf8", _c(line).cast("string"))


def envelope_array(text: Column | str) -> Column:
    """Variant of ``[text, END_MARK]``, or NULL when that is not valid JSON."""
    mark = '"\\u0000tallyspark-end"'
    return F.call_function("try_parse_json", F.concat(F.lit("["), _c(text), F.lit("\n," + mark + "]")))


def _single(wrapped: Column) -> Column:
    return ((F.call_function("try_variant_get", wrapped, F.lit("$[1]"), F.lit("string")) == F.lit(END_MARK))
            & F.call_function("try_variant_get", wrapped, F.lit("$[2]")).isNull())


def _is_string(value: Column) -> Column:
    return F.call_function("schema_of_variant", value) == F.lit("STRING")


def envelope_payload(text: Column | str, wrapped: Column | str) -> Column:
    """The payload of a good envelope, else NULL.

    Good envelopes: valid UTF-8, exactly one JSON object with only JSON white space around
    it, whose textPayload (last one wins on repeats) is a JSON string.
    """
    value = F.call_function("try_variant_get", _c(wrapped), F.lit("$[0].textPayload"))
    return F.when(_c(text).isNotNull() & _single(_c(wrapped)) & _is_string(value),
                  F.call_function("variant_get", value, F.lit("$"), F.lit("string")))


def envelope_problem(text: Column | str, wrapped: Column | str, payload: Column | str) -> Column:
    """The first problem of an envelope, NULL when it has a payload; only the others are examined."""
    t, w = _c(text), _c(wrapped)
    value = F.call_function("try_variant_get", w, F.lit("$[0].textPayload"))
    is_object = F.call_function(
        "schema_of_variant", F.call_function("try_variant_get", w, F.lit("$[0]"))).startswith("OBJECT")
    return (F.when(_c(payload).isNotNull(), F.lit(None).cast("string"))
            .when(t.isNull(), F.lit("invalid_utf8"))
            .when(w.isNull() | ~_single(w), F.lit("invalid_json"))
            .when(value.isNotNull(), F.when(_is_string(value), F.lit(None).cast("string"))
                  .otherwise(F.lit("payload_not_string")))
            .when(is_object, F.lit("no_payload"))
            .otherwise(F.lit("invalid_json")))


def insert_id(wrapped: Column | str) -> Column:
    """The envelope's insertId when it is a JSON string, else NULL."""
    value = F.call_function("try_variant_get", _c(wrapped), F.lit("$[0].insertId"))
    return F.when(F.call_function("schema_of_variant", value) == "STRING",
                  F.call_function("variant_get", value, F.lit("$"), F.lit("string")))


def matches_grammar(payload: Column | str) -> Column:
    return _c(payload).rlike(ACCESS_LOG_PATTERN)


# Separator used to pull all 11 groups out with one regex pass; payloads that contain it
# take the slower path of one extraction per group.
_SEPARATOR = "\u0001"


def joined_fields(payload: Column | str) -> Column:
    """The 11 captured texts with separators between them, in the regex pass that also tests the
    payload: one that does not match stays as it is. NULL for payloads that hold a separator."""
    p = _c(payload)
    groups = _SEPARATOR.join(f"${i + 1}" for i in range(len(FIELD_NAMES)))
    return F.when(F.instr(p, _SEPARATOR) == 0, F.regexp_replace(p, ACCESS_LOG_PATTERN, groups))


def joined_matches(payload: Column | str, joined: Column | str) -> Column:
    """Whether the payload matches the grammar, given its ``joined_fields``."""
    j = _c(joined)
    return F.when(j.isNotNull(), F.instr(j, _SEPARATOR) > 0).otherwise(matches_grammar(payload))


def grammar_fields(payload: Column | str, joined: Column | str) -> Column:
    """The 11 captured texts as an array (meaningful only where the payload matches)."""
    p, j = _c(payload), _c(joined)
    slow = F.array(*[F.regexp_extract(p, ACCESS_LOG_PATTERN, i + 1)
                     for i in range(len(FIELD_NAMES))])
    return F.when(j.isNotNull(), F.split(j, _SEPARATOR, -1)).otherwise(slow)


def parse_integer(text: Column | str) -> Column:
    """Signed base-10 integer within 64 bits; anything else (such as '-', '1_000') is NULL."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def time_parts(text: Column | str) -> Column:
    """The 10 groups of TIME_PATTERN as an array (one regex pass), or NULL when the text
    does not fit the pattern. A fitting text holds no separator character."""
    t = _c(text)
    joined = F.regexp_replace(t, TIME_PATTERN, _SEPARATOR.join(f"${i}" for i in range(1, 11)))
    return F.when(t.rlike(TIME_PATTERN), F.split(joined, _SEPARATOR, -1))


def epoch_from_parts(parts: Column | str) -> Column:
    """Epoch seconds from ``time_parts``: local time minus offset; NULL unless the parts
    form a real calendar time with seconds below 60 and an offset below 24 hours."""
    p = _c(parts)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(p[1]))
    year, second = p[2].cast("int"), p[5].cast("int")
    off_hours, off_minutes = F.when(p[8] != "", p[8].cast("int")), F.when(p[9] != "", p[9].cast("int"))
    is_z = p[6] == "Z"
    sign = F.when(p[7] == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.when(is_z, F.lit(0)).otherwise(sign * (off_hours * 3600 + off_minutes * 60))
    local = F.call_function(
        "try_make_timestamp", year, month.cast("int"), p[0].cast("int"),
        p[3].cast("int"), p[4].cast("int"), second, F.lit("UTC"))
    valid = (p.isNotNull() & (month > 0) & (second < 60) & (year >= 1)
             & (is_z | (off_hours < 24)))
    return F.when(valid & local.isNotNull(), F.unix_seconds(local) - offset)


def parse_log_time(text: Column | str) -> Column:
    """Epoch seconds of 'd/Mon/yyyy:H:m:s offset'; NULL when the text is not a real time.

    For use on small frames; ``parse_lines`` computes ``time_parts`` in its own stage."""
    return epoch_from_parts(time_parts(text))


def epoch_to_timestamp(epoch: Column | str) -> Column:
    return F.timestamp_seconds(_c(epoch))


def escape_quotes(col: Column | str) -> Column:
    """Replace each ' by the two characters \\' (backslashes already present are kept)."""
    return F.replace(_c(col), F.lit("'"), F.lit("\\'"))
