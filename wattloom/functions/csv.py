"""SQL expressions for parsing CSV lines whose schema varies between files.

Spark's CSV reader applies one schema to all files by position and can't distinguish missing fields from
empty ones, so lines are split here and later mapped to their own file's header.
"""

from __future__ import annotations

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Lines without quotes skip the regex extraction."""
    return f"""if(contains({line}, '"'), regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}', 1), split({line}, ',', -1))"""


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    is_quoted = f"""startswith({field}, '"') AND endswith({field}, '"') AND octet_length({field}) > 1"""
    return f"""if({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def parse_header(line: str) -> str:
    """Parse a header line into column names, removing the byte-order mark and quotes."""
    without_bom = (
        f"if(startswith({line}, '{_BYTE_ORDER_MARK}'), substr({line}, 2), {line})"
    )
    return f"transform({split_fields(without_bom)}, field -> {unquote('field')})"


def quote_if_needed(text: str) -> str:
    """Format a string as a CSV field, quoting and escaping it if it contains a comma or quote."""
    return f"""if({text} RLIKE '[",]', concat('"', replace({text}, '"', '""'), '"'), {text})"""
