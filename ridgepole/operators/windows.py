"""Rolling training and validation windows for weekly retraining."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_add, datediff, floor, greatest, least, lit, when

from ridgepole.frames import create_local_df
from ridgepole.functions.dates import ONE_DAY, DateRange, to_utc_date
from ridgepole.schemas import DATE, DAY, INT, TEXT, make_schema

TRAIN_DAYS = 180
WEEK_DAYS = 7


@dataclass(frozen=True)
class TrainValidWindows:
    """The training and validation date ranges for a model."""

    train: DateRange
    valid: DateRange

    def as_params(self) -> dict[str, str]:
        """Return the four boundary dates as run parameters for the registry."""
        return {
            "train_start_dt": self.train.start.isoformat(),
            "train_end_dt": self.train.end.isoformat(),
            "valid_start_dt": self.valid.start.isoformat(),
            "valid_end_dt": self.valid.end.isoformat(),
        }


def rolling_windows(
    anchor: date, train_days: int = TRAIN_DAYS, valid_days: int = WEEK_DAYS
) -> TrainValidWindows:
    """Return a validation window ending the day before `anchor` and the training window directly preceding it."""
    valid = DateRange(
        to_utc_date(anchor) - valid_days * ONE_DAY, to_utc_date(anchor) - ONE_DAY
    )
    return TrainValidWindows(
        DateRange(valid.start - train_days * ONE_DAY, valid.start - ONE_DAY), valid
    )


def rolling_split(df: DataFrame, anchor: date) -> DataFrame:
    """Add `days_before` (days until the anchor day) and `split_name` (`train`, `valid` or `unused`)."""
    windows = rolling_windows(anchor)
    split_name = (
        when(windows.train.holds(), "train")
        .when(windows.valid.holds(), "valid")
        .otherwise("unused")
    )
    return df.withColumns(
        {
            "days_before": datediff(lit(to_utc_date(anchor)), DAY),
            "split_name": split_name,
        }
    )


@dataclass(frozen=True)
class WeeklySchedule:
    """A retraining schedule with an anchor day every seven days, from `first` up to `last`.

    Training windows overlap, so a row belongs to about 26 of them. The window boundaries divide the calendar
    into *slices*, each entirely inside or outside any given window. Reports aggregate each row once by slice and
    roll the slices up into windows, instead of duplicating rows for every window.
    """

    first: date
    last: date
    train_days: int = TRAIN_DAYS

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The schedule ends on {self.last}, before its first anchor day {self.first}"
            )

    @cached_property
    def windows(self) -> dict[date, TrainValidWindows]:
        """The windows for each anchor day, in date order."""
        anchors = DateRange(self.first, self.last).days()[::WEEK_DAYS]
        return {anchor: rolling_windows(anchor, self.train_days) for anchor in anchors}

    @property
    def span(self) -> DateRange:
        """The date range spanning all windows."""
        return DateRange(
            self.windows[self.first].train.start, max(self.windows) - ONE_DAY
        )

    @property
    def validated(self) -> DateRange:
        """The date range spanning all validation weeks."""
        return DateRange(self.windows[self.first].valid.start, self.span.end)

    def week_number(self) -> Column:
        """Return the zero-based index of the anchor day whose validation week contains the row's date."""
        return _weeks_since(self.validated.start)

    def next_anchor(self) -> Column:
        """Return the anchor day whose validation week contains the row's date, even outside the schedule."""
        return date_add(lit(self.first), self.week_number() * WEEK_DAYS)

    def slice_number(self) -> Column:
        """Return the row's slice number, which increases at the start of each training window or validation week."""
        last_train_index = least(
            _weeks_since(self.span.start), lit(len(self.windows) - 1)
        )
        return last_train_index + greatest(self.week_number(), lit(-1))

    def slices_of(self, window: DateRange) -> range:
        """Return the slice numbers that make up one of the schedule's windows."""

        def get_slice_number(day: date) -> int:
            last_train_index = min(
                (day - self.span.start).days // WEEK_DAYS, len(self.windows) - 1
            )
            return last_train_index + max(
                (day - self.validated.start).days // WEEK_DAYS, -1
            )

        return range(get_slice_number(window.start), get_slice_number(window.end) + 1)

    def window_slices(self, spark: SparkSession) -> DataFrame:
        """Return one row per `anchor_day`, `role` (`train` or `valid`) and `slice` of that window."""
        rows = [
            (anchor, role, slice_number)
            for anchor, windows in self.windows.items()
            for role, window in (("train", windows.train), ("valid", windows.valid))
            for slice_number in self.slices_of(window)
        ]
        return create_local_df(
            spark, rows, make_schema(anchor_day=DATE, role=TEXT, slice=INT)
        )

    def anchor_days(self, spark: SparkSession) -> DataFrame:
        """Return one row per `anchor_day`."""
        return create_local_df(
            spark, [(anchor,) for anchor in self.windows], make_schema(anchor_day=DATE)
        )


def _weeks_since(start: date) -> Column:
    return floor(datediff(DAY, lit(start)) / WEEK_DAYS).cast("int")
