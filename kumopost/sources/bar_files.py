"""Validate the provider's per-symbol CSV downloads, then parse or quarantine each file as a whole.

Spark's CSV reader would accept data that these rules reject, and can't handle headers that vary between files.
"""

from pyspark.sql import DataFrame

from kumopost.functions.dates import ISO_DATE
from kumopost.functions.text import literal
from kumopost.operators.bars import nullify_non_finite_prices
from kumopost.operators.rows import latest_per_key

_PRICE_PATTERN = "(?:[0-9]+(?:[.][0-9]+)?|NaN|)"
# Bar column name: (CSV header name, regex for a valid value, Spark SQL type).
_COLUMNS = {
    "trade_date": ("Date", f"({ISO_DATE})", "date"),
    "high": ("High", _PRICE_PATTERN, "double"),
    "low": ("Low", _PRICE_PATTERN, "double"),
    "close": ("Close", _PRICE_PATTERN, "double"),
    "volume": ("Volume", "(?:[0-9]{1,18}|NaN|)", "bigint"),
}


def _valid_line_pattern_sql() -> str:
    """Build SQL for a regex that matches valid data lines for a file's header and captures their date."""
    skip_fields = r"(?:[^,\n]*+,){%d}+"
    lookaheads = "".join(
        f"(?={skip_fields}{field_pattern}(?:,|$))"
        for _, field_pattern, _ in _COLUMNS.values()
    )
    pattern = rf"(?dm)^{lookaheads}{skip_fields}[^,\n]*+$"
    return f"format_string({literal(pattern)}, {', '.join(f'{name}_at' for name in _COLUMNS)}, size(header) - 1)"


def validate_bar_files(bar_files: DataFrame) -> DataFrame:
    """Validate the latest file per code, returning its data `lines`, column indexes and rejection `reason`, if any.

    Each file is validated in a single regex pass, so selecting the latest file is the only shuffle.
    """
    header_names = {name: header_name for name, (header_name, _, _) in _COLUMNS.items()}
    header_checks = (
        f"size(header) - size(array_remove(header, '{header_name}')) = 1"
        for header_name in header_names.values()
    )
    all_lines_expr = r"array_remove(split(regexp_replace(body, r'\A\x{FEFF}|\r(?=\n)', ''), '\n'), '')"
    dates_expr = (
        rf"regexp_extract_all(array_join(lines, '\n'), {_valid_line_pattern_sql()})"
    )
    return (
        latest_per_key(bar_files, ["code"], ["fetched_at", "file_id"])
        .selectExpr("* EXCEPT (body)", f"{all_lines_expr} AS all_lines")
        .selectExpr(
            "* EXCEPT (all_lines)",
            "split(get(all_lines, 0), ',') AS header",
            "slice(all_lines, 2, size(all_lines)) AS lines",
        )
        .selectExpr(
            "*",
            f"{' AND '.join(header_checks)} AS has_columns",
            *(
                f"int(array_position(header, '{header_name}')) - 1 AS {name}_at"
                for name, header_name in header_names.items()
            ),
        )
        .selectExpr("*", f"IF(has_columns, {dates_expr}, NULL) AS dates")
        .selectExpr(
            "* EXCEPT (header, has_columns, dates)",
            """CASE WHEN header IS NULL THEN 'empty'
                    WHEN NOT has_columns THEN 'missing_column'
                    WHEN size(array_compact(try_cast(dates AS array<date>))) < size(lines) THEN 'bad_row'
                    WHEN size(array_distinct(dates)) < size(lines) THEN 'repeated_date' END AS reason""",
        )
    )


def parse_valid_bars(validated_files: DataFrame) -> DataFrame:
    """Parse bars from the files that passed `validate_bar_files`.

    This and `get_rejected_symbols` drop rows with explode, as the optimizer would repeat the validation in a filter.
    """
    lines = validated_files.selectExpr(
        "*", "explode(IF(reason IS NULL, lines, NULL)) AS line"
    )
    fields = lines.selectExpr("*", "split(line, ',') AS fields")
    cast_exprs = (
        f"try_cast(get(fields, {name}_at) AS {data_type}) AS {name}"
        for name, (_, _, data_type) in _COLUMNS.items()
    )
    return nullify_non_finite_prices(
        fields.selectExpr("code", *cast_exprs, "fetched_at")
    )


def get_rejected_symbols(validated_files: DataFrame) -> DataFrame:
    """Return the code, file ID and rejection reason of each file that failed `validate_bar_files`."""
    return validated_files.selectExpr(
        "code", "file_id", "explode(array_compact(array(reason))) AS reason"
    )
