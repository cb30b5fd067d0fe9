"""Parse and write sender state files: JSON objects mapping article URLs to `{"date": ..., "timestamp": ...}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.functions.dates import format_timestamp, parse_timestamp
from kumopost.functions.text import filled, json_string, literal
from kumopost.functions.web import extract_origin
from kumopost.operators.rows import posexplode_array, concat_in_order, latest_per_key
from kumopost.sources.files import NO_CHECKSUM_OPTIONS, Files

DOCUMENTS_DIR = "ledger_documents"

_JSON_STRING = literal(r'"((?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+)"')
_JSON_SCALAR = literal(
    r"-?+(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false"
)
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_STRUCTURE_SCHEMA = "objects array<map<string, map<string, struct<`-2`: struct<number: int>>>>>, corrupt string"
_ENTRY_TEMPLATE = '  {url}: {{\n    "date": {date},\n    "timestamp": {timestamp}\n  }}'


def _json_structure_sql() -> str:
    """Build SQL that splits `body` on string literals and replaces potentially long tokens with placeholders.

    Keys and string values are replaced by their string index. String value indexes and arrays are each wrapped in
    two nested objects under negative keys, and other scalars become null. Every value is then an object or null
    and fits a single schema, and the result is valid JSON if and only if the body is.
    """
    # A quote outside a matched literal belongs to a malformed string and must not pair up with another quote.
    segment_expr = f"""regexp_replace(replace(gap, '"', '?'), {_JSON_SCALAR}, 'null')"""
    segment_expr = (
        f"""replace(replace({segment_expr}, '[', '{{"-1":{{"-1":['), ']', ']}}}}')"""
    )
    placeholder_expr = r"""CASE WHEN i = 0 THEN ''
                      WHEN startswith(btrim(gap, ' \t\n\r'), ':') THEN concat('"', string(i - 1), '"')
                      ELSE concat('{"-2":{"number":', string(i - 1), '}}') END"""
    return f"array_join(transform(split(body, {_JSON_STRING}), (gap, i) -> concat({placeholder_expr}, {segment_expr})), '')"


def _string_lookup_sql(index_expr: str) -> str:
    return f"get(strings, int({index_expr}))"


def _member_value_sql(key: str) -> str:
    """Build SQL for the value of an entry's last member named `key`, or null if it is not a string."""
    members_expr = f"filter(map_entries(entry.value), member -> {_string_lookup_sql('member.key')} = '{key}')"
    return _string_lookup_sql(f"try_element_at({members_expr}, -1).value.`-2`.number")


def ledger_entries(files: DataFrame) -> DataFrame:
    """Parse ledger files into one row per `file_id` and URL, skipping any that aren't a single valid JSON object.

    The JSON parser rejects very long keys and numbers, so it parses placeholders, and the strings are restored
    by index. It also ignores trailing content, so a sentinel object is appended, which is parsed as the
    second array element only if the body has no trailing content.
    """
    unescape_expr = f"""from_json(concat('["', s, '"]'), 'array<string>', map('maxStringLen', '{_NO_LIMIT}'))[0]"""
    strings_expr = rf"transform(regexp_extract_all(body, {_JSON_STRING}), s -> IF(contains(s, '\\'), {unescape_expr}, s))"
    wrapped_json = F.concat(
        F.lit('{"objects":['), F.expr(_json_structure_sql()), F.lit(',{"end":null}]}')
    )
    is_valid_expr = "doc.corrupt IS NULL AND size(doc.objects) = 2 AND map_contains_key(get(doc.objects, 1), 'end')"
    entry_expr = f"struct({_string_lookup_sql('entry.key')} AS url, {_member_value_sql('date')} AS label, {_member_value_sql('timestamp')} AS time)"
    entries_expr = f"transform(map_entries(doc.objects[0]), entry -> {entry_expr})"
    documents = (
        files.filter(r"body RLIKE r'\A\s*+\{'")
        .select(
            "file_id",
            F.expr(strings_expr).alias("strings"),
            F.from_json(
                wrapped_json, _JSON_STRUCTURE_SCHEMA, _STRICT_JSON_OPTIONS
            ).alias("doc"),
        )
        .selectExpr("file_id", f"IF({is_valid_expr}, {entries_expr}, NULL) AS entries")
    )
    entries = posexplode_array(documents, "entries", "file_id").selectExpr(
        "file_id",
        "item.url",
        "pos",
        "item.label AS date_label",
        f"{parse_timestamp('item.time')} AS processed_at",
    )
    return latest_per_key(entries, ["file_id", "url"], ["pos"]).drop("pos")


def ledger_documents(ledger: DataFrame) -> DataFrame:
    """Serialize the ledger to one JSON `body` and `n_entries` count per `site`, ordering entries by `processed_at`."""
    entry_expr = filled(
        _ENTRY_TEMPLATE,
        url=json_string("url"),
        date=json_string("date_label"),
        timestamp=f"""nvl(concat('"', {format_timestamp("processed_at")}, '"'), 'null')""",
    )
    entries = ledger.selectExpr(
        f"{extract_origin('url')} AS site",
        "processed_at",
        "url",
        f"{entry_expr} AS text",
    )
    documents = concat_in_order(entries, "site", ["processed_at", "url"], ",\n")
    return documents.selectExpr(
        "site", "n_rows AS n_entries", r"concat('{\n', text, '\n}') AS body"
    )


def _document_name(site_expr: str) -> str:
    """Build SQL for a sanitized file name. A site can be arbitrary text, so a hash suffix prevents collisions."""
    slug_expr = f"left(regexp_replace({site_expr}, '[^0-9A-Za-z.]+', '-'), 80)"
    return f"concat('site-', {slug_expr}, '-', md5({site_expr}), '.json')"


def document_path(site_expr: str) -> str:
    """Build SQL for a site's file path, relative to the output directory."""
    return f"concat('{DOCUMENTS_DIR}/', {_document_name(site_expr)})"


def write_documents(documents: DataFrame, out_dir: str) -> None:
    """Write each `site`'s `body` to its path, on any file system that Spark can write to."""
    # The text writer appends a line separator to every row. Use the closing brace so that nothing extra is written.
    files = documents.selectExpr(
        f"{_document_name('site')} AS name", "left(body, length(body) - 1) AS value"
    )
    with Files(documents.sparkSession, out_dir).own_folder() as staging_dir:
        writer = files.write.options(**NO_CHECKSUM_OPTIONS).partitionBy("name")
        writer.text(f"{staging_dir}/{DOCUMENTS_DIR}", compression="none", lineSep="}")
        Files(documents.sparkSession, f"{out_dir}/{DOCUMENTS_DIR}").move_in(
            f"{staging_dir}/{DOCUMENTS_DIR}"
        )
