"""SQL fragments for strict date parsing and formatting. All results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

LOCAL_UTC_OFFSET_HOURS = 9

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
_DATE_LABEL = "[0-9]{1,2}월 [0-9]{1,2}일"


def date_literals(dates: Iterable[date]) -> str:
    """Format dates as a comma-separated list of SQL DATE literals."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def parse_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD date. Other formats and invalid dates evaluate to null."""
    return rf"IF({text} RLIKE r'\A{ISO_DATE}\z', try_cast({text} AS date), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a strict YYYY-MM-DDTHH:MM:SS.sssZ timestamp. Invalid input evaluates to null."""
    return rf"IF({text} RLIKE r'\A{ISO_DATE}T{_ISO_TIME}Z\z', try_cast({text} AS timestamp_ltz), NULL)"


def to_local_date(ts_expr: str, utc_offset_hours: int = 0) -> str:
    """Convert a timestamp to a date at a fixed UTC offset."""
    return f"date_from_unix_date(int(floor((unix_seconds({ts_expr}) + {utc_offset_hours * 3600}) / 86400)))"


def format_local_datetime(
    ts_expr: str, utc_offset_hours: int = 0, separator: str = " "
) -> str:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS at a fixed UTC offset, truncated to seconds."""
    second_of_day = f"pmod(unix_seconds({ts_expr}) + {utc_offset_hours * 3600}, 86400)"
    fields = (
        f"lpad(string({second_of_day} DIV {unit} % 60), 2, '0')"
        for unit in (3600, 60, 1)
    )
    return f"concat(string({to_local_date(ts_expr, utc_offset_hours)}), '{separator}', concat_ws(':', {', '.join(fields)}))"


def format_timestamp(ts_expr: str) -> str:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS.sssZ, truncated to milliseconds."""
    millis = f"lpad(string(pmod(unix_millis({ts_expr}), 1000)), 3, '0')"
    return (
        f"concat({format_local_datetime(ts_expr, separator='T')}, '.', {millis}, 'Z')"
    )


def date_label(date_expr: str) -> str:
    """Format a date as the Korean month-day label used in headlines, such as `1월 5일`."""
    return f"concat(string(month({date_expr})), '월 ', string(day({date_expr})), '일')"


def extract_date_labels(text: str, strict: bool) -> str:
    """Extract every date label that is a substring of the text.

    `11월 5일` also yields `1월 5일`. Set `strict` to reject labels directly preceded by a digit.
    """
    pattern = f"(?<![0-9])({_DATE_LABEL})" if strict else f"(?=({_DATE_LABEL}))"
    return f"regexp_extract_all({text}, '{pattern}', 1)"
