"""A synthetic price series that narrowly passes the screen."""

from datetime import date, timedelta

from tests.support.tables import at

WEEKDAYS = [
    day
    for day in (date(2025, 1, 6) + timedelta(offset) for offset in range(108))
    if day.weekday() < 5
]
AS_OF = WEEKDAYS[-1]


def make_bar_series(
    code,
    step_at=72,
    spike=1_000_000,
    usual_volume=100_000,
    last_close=950.0,
    missing_high=None,
    first=0,
):
    """Yield 78 bars that fall to 900, stay flat and step up to 950. The Ichimoku cloud at the last bar is 1125-1470."""
    for index, day in list(enumerate(WEEKDAYS))[first:]:
        close = (
            last_close
            if day == AS_OF
            else 950.0 if index >= step_at else max(2000.0 - 20 * index, 900.0)
        )
        high = None if index == missing_high else close + 10
        yield code, day, high, close - 10, close, (
            spike if index == 10 else usual_volume
        ), at(day, 7)
