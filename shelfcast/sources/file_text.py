"""Column expressions that parse the full text of a CSV or JSON file into records.

Malformed input returns null instead of raising, so a single job can validate millions of small
files and quarantine the invalid ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
    xxhash64,
)

# RFC 4180. Possessive quantifiers keep matching linear, with no recursion on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)\r?\n"

# Captures the text since the previous match, then an unquoted JSON number that is not a key.
_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def parse_csv_lines(text: Column) -> Column:
    """Parse each non-blank CSV line, including the header, into an array of cells.

    Empty cells become null. Returns null if a quoted cell is not closed properly.
    """
    terminated_text = concat(text, lit("\n"))
    lines = F.filter(
        regexp_extract_all(terminated_text, lit(_RECORD_PATTERN)),
        lambda line: line != "",
    )
    return when(
        terminated_text.rlike(rf"\A(?:{_RECORD_PATTERN})*+\z"),
        transform(lines, _parse_cells),
    )


def _parse_cells(line: Column) -> Column:
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"))
    return transform(raw_cells, _parse_cell_value)


def _parse_cell_value(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a CSV line ends inside a quoted cell, or null if its quoting is invalid."""
    text = concat(lit('"'), line) if starts_inside else line
    closed_pattern = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    unclosed_pattern = rf'\A(?:{_CELL_PATTERN},)*+"(?:[^"]++|"")*+\z'
    return when(text.rlike(closed_pattern), False).when(
        text.rlike(unclosed_pattern), True
    )


def parse_json_objects(text: Column) -> Column:
    """Parse a JSON array of objects into string maps, preserving the formatting of numbers.

    Returns null unless the text is exactly one complete array of objects.
    """
    # from_json accepts a single object as an array and ignores content after the first value.
    # To reject both cases, nest the input as the first of two arrays. The second is a sentinel
    # containing the input's hash, which the input itself cannot forge.
    checksum = xxhash64(text).cast("string")
    quoted_json = regexp_replace(text, _JSON_NUMBER_PATTERN, '$1"$2"')
    wrapped_json = concat(
        lit("["), quoted_json, lit(',[{"seal":"'), checksum, lit('"}]]')
    )
    parsed = from_json(
        wrapped_json, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )

    def extract_validated_objects(arrays: Column) -> Column:
        objects = get(arrays, 0)
        checksum_matches = get(get(arrays, 1), 0)["seal"] == checksum
        return when(checksum_matches & forall(objects, isnotnull), objects)

    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return transform(array(parsed), extract_validated_objects)[0]
