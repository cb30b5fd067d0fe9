"""SQL expression builders for text. They are Unicode-aware where Spark's built-ins handle only ASCII.

Arguments named `text` are SQL expressions, so the results also work inside array lambdas.
"""

import json
import re
from collections.abc import Iterable
from string import Formatter

# Unicode whitespace characters, plus the byte-order mark.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The characters that a browser writes as entities when it serialises text.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\xa0": "&nbsp;"}


def literal(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return (
        "'"
        + re.sub(r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", value)
        + "'"
    )


def literal_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace. Spark's built-in `trim` removes only U+0020."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def contains_any(text: str, words: Iterable[str]) -> str:
    """Check whether the text contains any of the words as a literal substring."""
    return (
        "("
        + (
            " OR ".join(f"contains({text}, {literal(word)})" for word in words)
            or "false"
        )
        + ")"
    )


def utf16_length(text: str) -> str:
    """Count UTF-16 code units. Supplementary characters, such as most emoji, count as two."""
    return rf"(length({text}) + regexp_count({text}, r'[\x{{10000}}-\x{{10FFFF}}]'))"


def _apply_replacements(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = f"replace({text}, {literal(old)}, {literal(new)})"
    return text


def escape_html(text: str) -> str:
    """Escape HTML characters the way a browser does when serialising text."""
    return _apply_replacements(text, HTML_ESCAPES)


def json_string(text: str) -> str:
    """Encode text as a JSON value, using only the required escapes, each in its shortest form."""
    escapes = {
        character: json.dumps(character)[1:-1]
        for character in ("\\", '"', *map(chr, range(0x20)))
    }
    escaped = rf"""IF({text} RLIKE r'["\\\x00-\x1f]', {_apply_replacements(text, escapes)}, {text})"""
    return f"""nvl(concat('"', {escaped}, '"'), 'null')"""


def filled(template: str, **expressions: str) -> str:
    """Render a `str.format` template from expressions, defaulting to same-named columns. Nulls render as empty."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(literal(literal_text))
        if field_name:
            parts.append(f"string({expressions.get(field_name, field_name)})")
    return f"concat_ws('', {', '.join(parts)})"
