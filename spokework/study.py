"""Date ranges, rush hours and holidays used by the analysis jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class StudyConfig:
    """Parameters shared by the analysis jobs.

    Attributes:
        since: Earliest trip start date for the route, hourly and borough studies. Defaults to
            the first full month of the expanded network.
        first_day: Start date of the active bike and station time series.
        last_day: End date of those time series.
        window_days: Length of each trailing window, in days.
        rush_hours: Hours of the day that count as rush hour from Monday to Friday.
        train_from: Start date of the ridership model's training data. The default excludes the
            system's first weeks, when ridership was still ramping up.
        expansion_after: Last day before the network was expanded.
    """

    since: date = date(2015, 9, 1)
    first_day: date = date(2013, 8, 1)
    last_day: date = date(2015, 12, 31)
    window_days: int = 28
    rush_hours: tuple[int, ...] = (7, 8, 9, 17, 18, 19)
    train_from: date = date(2013, 8, 1)
    expansion_after: date = date(2015, 8, 25)

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("window_days must be at least 1")
        if self.last_day < self.first_day:
            raise ValueError("last_day must not precede first_day")
        if not all(0 <= hour <= 23 for hour in self.rush_hours):
            raise ValueError("rush_hours must lie between 0 and 23")


STUDY_CONFIG = StudyConfig()

# Weekday holidays from July 2013 to December 2015, used to seed a new store.
WEEKDAY_HOLIDAYS = tuple(date.fromisoformat(day) for day in """
        2013-07-04 2013-09-02 2013-11-28 2013-11-29 2013-12-24 2013-12-25
        2014-01-01 2014-01-20 2014-02-17 2014-05-26 2014-07-04
        2014-09-01 2014-11-27 2014-11-28 2014-12-24 2014-12-25
        2015-01-01 2015-01-19 2015-02-16 2015-05-25 2015-07-03
        2015-09-07 2015-11-26 2015-11-27 2015-12-24 2015-12-25
    """.split())
