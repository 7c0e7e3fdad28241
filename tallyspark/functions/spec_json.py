"""SQL expressions over variant JSON used by the OpenAPI example job.

Documents are parsed once to ``VARIANT``; objects are read as ``map<string,variant>`` and
arrays as ``array<variant>`` (NULL when the value has another type), and documents are
rebuilt with ``to_variant_object``. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Example values by schema type, as JSON text.
DEFAULT_EXAMPLES = {
    "integer": "777",
    "string": '"I\'m string"',
    "number": "0.198",
    "boolean": "true",
    "array": '[1, 2, 3, "str", 5]',
    "object": '{"root": {"child": 10}, "name": "I\'m name"}',
}

# Example values for string formats, as JSON text; binary is U+00DE U+00AD U+00BE U+00EF twice.
FORMAT_EXAMPLES = {
    "date": '"2017-07-21"',
    "date-time": '"2017-07-21T17:32:28Z"',
    "byte": '"U3dhZ2dlciByb2Nrcw=="',
    "binary": '"\\u00de\\u00ad\\u00be\\u00ef\\u00de\\u00ad\\u00be\\u00ef"',
}

# A missing integer bound lies this far from the given one.
DEFAULT_RANGE = 100

# Integer bounds are read as this type: 34 digits before the point, 4 after it.
BOUND_TYPE = "decimal(38,4)"

KNOWN_TYPES = ("object", "array", "string", "integer", "number", "boolean")

# Closing element used to check that a text holds exactly one JSON value (see access_log).
_END = '"\\u0000tallyspark-end"'


def obj(x: str) -> str:
    """SQL: the value as map<string,variant> when it is a JSON object, else NULL."""
    return f"try_variant_get({x}, '$', 'map<string,variant>')"


def arr(x: str) -> str:
    """SQL: the value as array<variant> when it is a JSON array, else NULL."""
    return f"try_variant_get({x}, '$', 'array<variant>')"


def field(x: str, key: str) -> str:
    """SQL: the variant at key ``key`` (SQL NULL when absent or not an object)."""
    return f"try_variant_get({x}, '$[\"{key}\"]')"


def is_str(x: str) -> str:
    return f"coalesce(schema_of_variant({x}) = 'STRING', false)"


def str_value(x: str) -> str:
    """SQL: the string when the variant holds a JSON string, else NULL."""
    return f"CASE WHEN {is_str(x)} THEN variant_get({x}, '$', 'string') END"


def text_literal(text: str) -> str:
    """SQL: the text as a string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def escape_pointer(x: str) -> str:
    """SQL: RFC 6901 escaping of one reference token ('~' -> '~0', '/' -> '~1')."""
    return f"replace(replace({x}, '~', '~0'), '/', '~1')"


def value_key(json: str) -> str:
    """SQL: a hash of JSON text (as ``to_json`` writes it) that is equal for equal values: numbers
    count by value, so 100 equals 1e2, but long ones are told apart by every digit.

    Escaped backslashes and quotes become control characters, which JSON text never holds as
    they are; a string is then simply what lies between two quotes.
    """
    plain = f"replace(replace({json}, '\\\\\\\\', '\\u0001'), '\\\\\"', '\\u0002')"
    tokens = f"""regexp_extract_all({plain}, '"[^"]*"|-?[0-9][0-9.eE+-]*|[^"0-9-]+', 0)"""
    part = lambda i: f"regexp_extract(t, '^(-?)0*([0-9]*)\\\\.?([0-9]*)[eE]?([+-]?[0-9]*)$', {i})"
    digits = f"ltrim('0', concat({part(2)}, {part(3)}))"
    exponent = (f"coalesce(try_cast({part(4)} AS BIGINT), 0) - length({part(3)}) "
                f"+ length({digits}) - length(rtrim('0', {digits}))")
    number = f"IF({digits} = '', '0', concat({part(1)}, rtrim('0', {digits}), 'e', {exponent}))"
    return f"sha2(array_join(transform({tokens}, t -> IF(t RLIKE '^-?[0-9]', {number}, t)), ''), 256)"


def parse_document(doc: Column | str) -> Column:
    """Variant of the text when it is exactly one JSON value with only white space around it."""
    d = F.col(doc) if isinstance(doc, str) else doc
    wrapped = F.call_function("try_parse_json", F.concat(F.lit("["), d, F.lit("\n," + _END + "]")))
    single = ((F.call_function("try_variant_get", wrapped, F.lit("$[1]"), F.lit("string"))
               == F.lit("\u0000tallyspark-end"))
              & F.call_function("try_variant_get", wrapped, F.lit("$[2]")).isNull())
    return F.when(single, F.call_function("try_variant_get", wrapped, F.lit("$[0]")))


def is_object_list(x: str) -> str:
    """SQL: true when the value is a JSON array whose elements are all objects."""
    return f"coalesce(forall({arr(x)}, e -> {obj('e')} IS NOT NULL), false)"


def bad_path_item(paths: str) -> str:
    """SQL over the paths map: a path item that is not an object, a non-'parameters' key with
    a non-object value, or a 'parameters' value that is not a list of objects."""
    op_params = field("kv.value", "parameters")
    return f"""exists(map_values({paths}), item -> {obj('item')} IS NULL OR exists(
        map_entries({obj('item')}), kv -> CASE
            WHEN kv.key = 'parameters' THEN NOT {is_object_list('kv.value')}
            ELSE {obj('kv.value')} IS NULL
                 OR ({op_params} IS NOT NULL AND NOT {is_object_list(op_params)}) END))"""


def parameter_entries(paths: str) -> str:
    """SQL over the paths map: array of (path, method, position, param, list_pointer) for every
    element of every parameters list, path-level lists having method NULL."""
    lst = f"CASE WHEN kv.key = 'parameters' THEN kv.value ELSE {field('kv.value', 'parameters')} END"
    list_ptr = (f"concat('/paths/', {escape_pointer('pe.key')}, CASE WHEN kv.key = 'parameters' "
                f"THEN '' ELSE concat('/', {escape_pointer('kv.key')}) END, '/parameters')")
    return f"""flatten(transform(map_entries({paths}), pe -> coalesce(flatten(transform(
        map_entries({obj('pe.value')}), kv -> coalesce(transform({arr(lst)}, (p, i) -> named_struct(
            'path', pe.key,
            'method', CASE WHEN kv.key = 'parameters' THEN CAST(NULL AS STRING) ELSE kv.key END,
            'position', i, 'param', p, 'list_pointer', {list_ptr})), array()))), array())))"""


def request_body_entries(paths: str) -> str:
    """SQL over the paths map: array of (pointer, schema) for every requestBody media-type
    schema of every non-'parameters' path-item key."""
    content = f"try_variant_get(kv.value, '$.requestBody.content', 'map<string,variant>')"
    ptr = (f"concat('/paths/', {escape_pointer('pe.key')}, '/', {escape_pointer('kv.key')}, "
           f"'/requestBody/content/', {escape_pointer('mt.key')}, '/schema')")
    return f"""flatten(transform(map_entries({paths}), pe -> coalesce(flatten(transform(
        filter(map_entries({obj('pe.value')}), kv -> kv.key != 'parameters'),
        kv -> coalesce(transform(map_entries({content}), mt -> named_struct(
            'pointer', {ptr}, 'schema', {field('mt.value', 'schema')})), array()))), array())))"""
