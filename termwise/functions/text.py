"""Strict parsers for CSV lines and JSON values.

Spark's built-in parsers are permissive. These return null for malformed input, so that corrupt records are
quarantined rather than loaded with coerced values.
"""

from collections.abc import Iterable

from termwise.functions.expressions import literal

_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_WHOLE = r"-?[0-9]+(?:\.0+)?"
_QUOTED_DECIMAL = rf'\A"{_DECIMAL}"\z'

# Regex for a valid CSV field of each type. Possessive quantifiers keep matching linear in the field length.
_CSV_FIELDS = {
    "string": r'"(?:[^"]++|"")*+"|[^",]*+',
    "double": f'{_DECIMAL}|"{_DECIMAL}"|""|',
    "int": f'{_WHOLE}|"{_WHOLE}"|""|',
}


def parse_csv_fields(line: str, data_types: Iterable[str]) -> str:
    """Parse a CSV line into an array of strings, with null for empty fields.

    The whole array is null unless the line has one field per type, its quotes are balanced, and its numbers are plain
    decimals. An ``int`` may be written as 1.0.
    """
    line_pattern = ",".join(f"(?:{_CSV_FIELDS[data_type]})" for data_type in data_types)
    quoted_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_CSV_FIELDS['string']}),')})"
    fields = f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ','))"""
    unquoted = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    values = f"""transform({fields}, f -> if(f IN ('', '""'), NULL, {unquoted}))"""
    return f"if({line} RLIKE {literal(rf'\A{line_pattern}\z')}, {values}, NULL)"


def parse_json_document(text: str) -> str:
    """Parse ``text`` into a variant; null unless the entire string is a single JSON value.

    Spark stops parsing after the first value. No trailing content is valid inside both an array and an object,
    so parsing the input in both wrappers rejects it.
    """
    parsed_value = f"""variant_get(try_parse_json(concat('{{"value":', {text}, '}}')), '$.value')"""
    return f"if(json_array_length(concat('[', {text}, ']')) = 1, {parsed_value}, NULL)"


def json_string(variant: str) -> str:
    """Extract the decoded string from a variant; null for any other JSON type."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def json_number(json_text: str) -> str:
    """Parse a JSON value as a double; null unless it is a number."""
    return f"try_cast({json_text} AS double)"


def json_number_or_quoted(json_text: str) -> str:
    """Like :func:`json_number`, but also accept a quoted plain decimal."""
    is_quoted = f"""startswith({json_text}, '"') AND {json_text} RLIKE {literal(_QUOTED_DECIMAL)}"""
    return json_number(f"""if({is_quoted}, btrim({json_text}, '"'), {json_text})""")
