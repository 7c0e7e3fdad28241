"""OpenAPI example filling, as column expressions over a collection of documents.

Plan: every step works inside a document's own row, so the whole job is one narrow pass over the
table, without a shuffle or a join, however deep documents nest.

1. ``documents`` parses each text once to a variant and checks its structure.
2. ``with_results`` finds the schemas of a document and handles each in two loops, written with
   Spark's ``aggregate``: one walks down level by level and lists the typed nodes, the other
   goes through that list from its end and builds each node's example from its children's.
3. ``annotate`` puts the finished schemas back into the document.

Costly steps sit behind ``staged``, so that later filters cannot repeat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import spec_json as J
from tallyspark.operators.stages import staged

SEED = 0

NODE_TYPE = "struct<pointer:string,parent:string,name:string,depth:int,type:string,node:variant>"
LISTED_TYPE = NODE_TYPE[:-1] + ",kids:int>"
BUILT_TYPE = "struct<name:string,example:variant,new_node:variant>"


def documents(specs: DataFrame) -> DataFrame:
    """The given columns plus v (variant or NULL), paths and structural_error."""
    d = staged(specs, specs.columns, v=J.parse_document("doc"))
    d = staged(d, d.columns, paths=F.expr("try_variant_get(v, '$.paths', 'map<string,variant>')"))
    structural = F.expr(f"""CASE WHEN {J.obj('v')} IS NULL THEN 'invalid_json'
        WHEN paths IS NULL THEN 'no_paths'
        WHEN {J.bad_path_item('paths')} THEN 'bad_path_item' END""")
    return staged(d, d.columns, structural_error=structural)


def read_flags(docs: DataFrame) -> DataFrame:
    return docs.select(
        "spec_id", "source_path",
        F.col("v").isNotNull().alias("parsed"),
        F.expr(f"{J.obj('v')} IS NOT NULL").alias("is_object"),
        F.col("paths").isNotNull().alias("has_paths"))


def parameters(docs: DataFrame) -> DataFrame:
    """One row per parameter whose schema is a non-empty object, with its pointer."""
    usable = docs.where(F.col("structural_error").isNull())
    rows = usable.select("spec_id", F.inline(F.expr(parameter_schemas())))
    return rows.where(F.expr(f"size({J.obj('node')}) > 0"))


# ---- the schemas of a document, as SQL over its paths ------------------------------------------

def parameter_schemas() -> str:
    """SQL: array of every parameter's place, name, location, schema pointer and schema."""
    return f"""transform({J.parameter_entries('paths')}, e -> named_struct(
        'path', e.path, 'method', e.method, 'position', e.position,
        'name', {J.str_value(J.field('e.param', 'name'))},
        'location', {J.str_value(J.field('e.param', 'in'))},
        'pointer', concat(e.list_pointer, '/', e.position, '/schema'),
        'node', {J.field('e.param', 'schema')}))"""


def request_body_schemas() -> str:
    """SQL: array of (pointer, node) for every media-type schema of every request body."""
    return f"""transform({J.request_body_entries('paths')}, e -> named_struct(
        'pointer', e.pointer, 'node', e.schema))"""


# ---- walking down ------------------------------------------------------------------------------

def _let(value: str, name: str, body: str) -> str:
    """SQL: ``body`` with ``name`` standing for ``value``, which is evaluated once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _visited_type(node: str) -> str:
    """SQL: the node's type as text, or NULL for nodes that get no example: those that are no
    objects and those whose type is absent, null, '' or an empty list."""
    t = J.field(node, "type")
    return _let(t, "t", f"""CASE WHEN t IS NULL OR is_variant_null(t) THEN NULL
        WHEN {J.is_str('t')} THEN nullif(variant_get(t, '$', 'string'), '')
        WHEN size({J.arr('t')}) = 0 THEN NULL ELSE to_json(t) END""")


def _node(pointer: str, parent: str, name: str, depth: str, node: str) -> str:
    return (f"named_struct('pointer', {pointer}, 'parent', {parent}, 'name', {name}, "
            f"'depth', {depth}, 'type', {_visited_type(node)}, 'node', {node})")


def _children() -> str:
    """SQL over the node ``n``: its typed children, from properties or items."""
    prop = _node(f"concat(n.pointer, '/properties/', {J.escape_pointer('p.key')})",
                 "n.pointer", "p.key", "n.depth + 1", "p.value")
    item = _node("concat(n.pointer, '/items')", "n.pointer", "CAST(NULL AS STRING)", "n.depth + 1",
                 J.field("n.node", "items"))
    return f"""filter(CASE n.type
        WHEN 'object' THEN coalesce(transform(map_entries({J.obj(J.field('n.node', 'properties'))}),
             p -> {prop}), CAST(array() AS array<{NODE_TYPE}>))
        WHEN 'array' THEN array({item})
        ELSE CAST(array() AS array<{NODE_TYPE}>) END, c -> c.type IS NOT NULL)"""


def _listed_nodes(root: str) -> str:
    """SQL: the typed nodes below and at ``root`` (pointer, node), level by level, each with the
    number of its typed children.

    A level has at least one opening brace of its own in the schema's text, so their number is
    enough turns for the loop; turns after the last level change nothing.
    """
    text = f"to_json({root}.node)"
    turns = _let(text, "txt", "length(txt) - length(replace(txt, '{', ''))")
    first = _node(f"{root}.pointer", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)", "0", f"{root}.node")
    start = f"""CAST(named_struct('open', filter(array({first}), c -> c.type IS NOT NULL), 'done', array())
        AS struct<open:array<{NODE_TYPE}>,done:array<{LISTED_TYPE}>>)"""
    listed = ", ".join(f"'{f}', x.n.{f}" for f in ("pointer", "parent", "name", "depth", "type", "node"))
    step = _let(f"transform(s.open, n -> named_struct('n', n, 'kids', {_children()}))", "level", f"""
        named_struct('open', flatten(transform(level, x -> x.kids)),
            'done', concat(s.done, transform(level, x -> named_struct({listed}, 'kids', size(x.kids)))))""")
    return f"""aggregate(sequence(0, {turns}), {start},
        (s, turn) -> CASE WHEN size(s.open) = 0 THEN s ELSE {step} END, s -> s.done)"""


# ---- building examples -------------------------------------------------------------------------

def _with(name: str, fields: list[str], **new: str) -> str:
    """SQL: the struct ``name`` with its ``fields`` and the ``new`` ones."""
    parts = [f"'{f}', {name}.{f}" for f in fields] + [f"'{f}', {x}" for f, x in new.items()]
    return f"named_struct({', '.join(parts)})"


def _with_bounds(nodes: str, seed: int) -> str:
    """SQL: the nodes with lo, hi, int_example and own_error.

    Bounds are compared as decimals, so very large and fractional ones count as they are.
    """
    fields = ["pointer", "parent", "name", "depth", "type", "node", "kids"]
    bound = "CASE WHEN n.type = 'integer' THEN try_variant_get(n.node, '$.{}', '" + J.BOUND_TYPE + "') END"
    given = _with("n", fields, low=bound.format("minimum"), high=bound.format("maximum"))
    ranged = _with("n", fields,
                   lo=f"CAST(ceil(coalesce(n.low, n.high - {J.DEFAULT_RANGE})) AS DECIMAL(38,0))",
                   hi=f"CAST(floor(coalesce(n.high, n.low + {J.DEFAULT_RANGE})) AS DECIMAL(38,0))")
    known = ", ".join(f"'{t}'" for t in J.KNOWN_TYPES)
    draw = f"n.lo + pmod(CAST(xxhash64({seed}, spec_id, n.pointer) AS DECIMAL(38,0)), n.hi - n.lo + 1)"
    final = _with("n", fields + ["lo", "hi"],
                  int_example=f"""CAST(CASE WHEN n.type != 'integer' OR n.lo > n.hi THEN NULL
                      WHEN n.lo IS NULL THEN 777 ELSE {draw} END AS DECIMAL(38,0))""",
                  own_error=f"""CASE WHEN n.type NOT IN ({known}) THEN 'unknown_type'
                      WHEN n.lo > n.hi THEN 'bad_bounds' END""")
    return f"transform(transform(transform({nodes}, n -> {given}), n -> {ranged}), n -> {final})"


def _example(ranges: bool) -> str:
    """SQL over the node ``n`` and its finished children ``k``: the example, as a variant.

    With ``ranges``, an integer that may vary is given as a text that holds its bounds.
    """
    span = "WHEN n.lo < n.hi THEN parse_json(concat('\"\\\\u0000', n.lo, '..', n.hi, '\"'))" if ranges else ""
    enum, fmt = J.arr(J.field("n.node", "enum")), J.str_value(J.field("n.node", "format"))
    formats = " ".join(f"WHEN '{k}' THEN {J.text_literal(v)}" for k, v in J.FORMAT_EXAMPLES.items())
    defaults = " ".join(f"WHEN '{k}' THEN {J.text_literal(v)}" for k, v in J.DEFAULT_EXAMPLES.items())
    props = J.obj(J.field("n.node", "properties"))
    return f"""CASE WHEN n.own_error IS NOT NULL OR exists(k, c -> c.example IS NULL) THEN NULL
        {span}
        WHEN n.type = 'string' THEN coalesce(try_element_at({enum}, 1),
             parse_json(CASE {fmt} {formats} ELSE {J.text_literal(J.DEFAULT_EXAMPLES['string'])} END))
        WHEN n.type = 'integer' THEN parse_json(CAST(n.int_example AS STRING))
        WHEN n.type = 'array' AND size(k) > 0 THEN to_variant_object(transform(k, c -> c.example))
        WHEN n.type = 'object' AND size({props}) > 0 THEN to_variant_object(map_concat(
             transform_values({props}, (pk, pv) -> parse_json('null')),
             map_from_entries(transform(k, c -> struct(c.name, c.example)))))
        ELSE parse_json(CASE n.type {defaults} END) END"""


def _new_node() -> str:
    """SQL over ``n``, ``k`` and the example ``ex``: the node with 'example' set and its typed
    children replaced by their finished forms."""
    base, props = J.obj("n.node"), J.obj(J.field("n.node", "properties"))
    return f"""to_variant_object(CASE
        WHEN n.type = 'object' AND size(k) > 0 THEN map_concat({base}, map('example', ex, 'properties',
             to_variant_object(map_concat({props}, map_from_entries(transform(k, c -> struct(c.name, c.new_node)))))))
        WHEN n.type = 'array' AND size(k) > 0 THEN map_concat({base}, map('example', ex, 'items', k[0].new_node))
        ELSE map_concat({base}, map('example', ex)) END)"""


def _finished(root: str, seed: int, ranges: bool) -> str:
    """SQL: pointer, the typed nodes with their examples, and the new schema of one root.

    The nodes are listed level by level. Read from the end, the children of a node are therefore
    always the oldest finished ones that no parent has taken yet.
    """
    start = f"""CAST(named_struct('waiting', array(), 'examples', array())
        AS struct<waiting:array<{BUILT_TYPE}>,examples:array<string>>)"""
    built = _let(_example(ranges), "ex", f"""named_struct(
        'waiting', concat(slice(s.waiting, n.kids + 1, size(s.waiting)),
             array(named_struct('name', n.name, 'example', ex, 'new_node', {_new_node()}))),
        'examples', concat(s.examples, array(to_json(ex))))""")
    loop = f"""aggregate(reverse(nodes), {start},
        (s, n) -> {_let('slice(s.waiting, 1, n.kids)', 'k', built)})"""
    row = _with("n", ["pointer", "parent", "depth", "type", "lo", "hi", "int_example", "own_error"],
                example="x")
    return _let(_with_bounds(_listed_nodes(root), seed), "nodes", _let(loop, "f", f"""named_struct(
        'pointer', {root}.pointer, 'new_node', try_element_at(f.waiting, 1).new_node,
        'nodes', zip_with(nodes, reverse(f.examples), (n, x) -> {row}))"""))


def _usable(schemas: str) -> str:
    return f"filter({schemas}, r -> size({J.obj('r.node')}) > 0)"


def with_results(docs: DataFrame, schemas: str, seed: int = SEED, ranges: bool = False) -> DataFrame:
    """Adds ``results``: one finished element per non-empty schema object that the SQL expression
    ``schemas`` finds in a document (NULL for documents with a structural error)."""
    results = f"""CASE WHEN structural_error IS NULL THEN transform(
        {_usable(schemas)}, r -> {_finished('r', seed, ranges)}) END"""
    return staged(docs, docs.columns, results=F.expr(results))


def node_rows(results: DataFrame) -> DataFrame:
    """All typed nodes with their examples, one row each."""
    return results.select("spec_id", F.inline(F.expr("flatten(results.nodes)")))


def parameter_examples(results: DataFrame) -> DataFrame:
    """The columns of ``results`` but the parsed ones, and ``examples``: one element per parameter
    with its place, name, location, occurrence among equal ones, and example (JSON text).

    Documents with an error are left out. ``results`` must come from ``parameter_schemas``.
    """
    keep = [c for c in results.columns
            if c not in ("doc", "v", "paths", "structural_error", "results")]
    same = " AND ".join(f"o.{c} <=> p.{c}" for c in ("path", "method", "name", "location"))
    labelled = f"""zip_with({_usable(parameter_schemas())}, results, (r, f) -> named_struct('path', r.path,
        'method', r.method, 'name', r.name, 'location', r.location, 'example', get(f.nodes, 0).example))"""
    rows = staged(results.where(document_error().isNull()), keep, listed=F.expr(labelled))
    return rows.select(*keep, F.expr(f"""transform(listed, (p, i) -> named_struct('path', p.path,
        'method', p.method, 'name', p.name, 'location', p.location, 'occurrence',
        CAST(size(filter(slice(listed, 1, i + 1), o -> {same})) AS BIGINT), 'example', p.example))""")
        .alias("examples"))


def example_changes(examples: DataFrame) -> DataFrame:
    """Parameters whose example differs between consecutive uploads of one source_path.

    ``examples`` comes from ``parameter_examples`` with ``ranges`` and holds source_path,
    uploaded_at and spec_id. Uploads are ordered by ids alone. Each parameter then meets its
    counterpart in one grouping, as the new side of its own upload and the old side of the next.
    """
    order = Window.partitionBy("source_path").orderBy("uploaded_at", "spec_id")
    neighbours = examples.select("spec_id", F.lag("spec_id").over(order).alias("before"),
                                 F.lead("spec_id").over(order).alias("after"))
    sides = F.expr("""filter(array(
        named_struct('new_spec_id', IF(before IS NULL, NULL, spec_id), 'old_spec_id', before, 'is_new', true),
        named_struct('new_spec_id', after, 'old_spec_id', spec_id, 'is_new', false)),
        s -> s.new_spec_id IS NOT NULL)""")
    rows = (examples.select("source_path", "spec_id", F.inline("examples")).join(neighbours, "spec_id")
            .select("source_path", F.inline(sides), "path", "method", "name", "location", "occurrence", "example"))
    key = ["source_path", "old_spec_id", "new_spec_id", "path", "method", "name", "location", "occurrence"]
    pairs = rows.groupBy(*key).agg(F.max(F.when(~F.col("is_new"), F.col("example"))).alias("old"),
                                   F.max(F.when(F.col("is_new"), F.col("example"))).alias("new"))
    changed = pairs.where(~F.expr(J.value_key("old")).eqNullSafe(F.expr(J.value_key("new"))))
    # A text with bounds becomes the lower one of them.
    one = [F.regexp_replace(c, r'"\\u0000(-?[0-9]+)\.\.-?[0-9]+"', "$1").alias(f"{c}_example") for c in ("old", "new")]
    return changed.select(*key, *one)


# ---- documents ---------------------------------------------------------------------------------

def document_error() -> F.Column:
    """The first problem of a document: of its structure, then of types, then of bounds."""
    found = "exists(results, r -> exists(r.nodes, n -> n.own_error = '{0}')) THEN '{0}'"
    return F.expr(f"""CASE WHEN structural_error IS NOT NULL THEN structural_error
        WHEN {found.format('unknown_type')} WHEN {found.format('bad_bounds')} END""")


def spec_errors(results: DataFrame) -> DataFrame:
    """spec_id and error (NULL when the document can be annotated)."""
    return results.select("spec_id", document_error().alias("error"))


def _rebuild_list(lst: str, prefix: str) -> str:
    ptr = f"concat({prefix}, '/', i, '/schema')"
    return f"""to_variant_object(transform({J.arr(lst)}, (e, i) -> CASE
        WHEN try_element_at(repl, {ptr}) IS NULL THEN e
        ELSE to_variant_object(map_concat({J.obj('e')}, map('schema', try_element_at(repl, {ptr})))) END))"""


def rebuilt_document() -> F.Column:
    """SQL over (v, paths, repl): the document with each replaced parameter schema swapped in."""
    path_prefix = f"concat('/paths/', {J.escape_pointer('pk')})"
    op_prefix = f"concat('/paths/', {J.escape_pointer('pk')}, '/', {J.escape_pointer('ik')})"
    op_params = J.field("iv", "parameters")
    item = f"""to_variant_object(transform_values({J.obj('pv')}, (ik, iv) -> CASE
        WHEN ik = 'parameters' THEN {_rebuild_list('iv', f"concat({path_prefix}, '/parameters')")}
        WHEN {op_params} IS NULL THEN iv
        ELSE to_variant_object(map_concat({J.obj('iv')}, map('parameters',
             {_rebuild_list(op_params, f"concat({op_prefix}, '/parameters')")}))) END))"""
    return F.expr(f"""to_json(to_variant_object(map_concat({J.obj('v')}, map('paths',
        to_variant_object(transform_values(paths, (pk, pv) -> {item}))))))""")


def annotate(results: DataFrame) -> DataFrame:
    """spec_id, doc (annotated JSON, NULL on error) and error, for every document."""
    repl = F.expr("map_from_entries(transform(results, r -> struct(r.pointer, r.new_node)))")
    d = staged(results, ["spec_id", "v", "paths"], error=document_error(), repl=repl)
    return staged(d, ["spec_id"], doc=F.when(F.col("error").isNull(), rebuilt_document()),
                  error=F.col("error"))
