"""Scoring with the current or point-in-time champion (production) model."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, expr, get, lit

from ridgepole.errors import UnusableModelError
from ridgepole.frames import collect_bounded
from ridgepole.functions.dates import SCORING_DELAY, timestamp_lit, date_bucket_index
from ridgepole.functions.targets import require_target
from ridgepole.models.linear import LinearModel, predict, predict_with_each
from ridgepole.operators.artifacts import with_weights
from ridgepole.operators.champions import (
    get_latest_active_promotion,
    registered_promotions,
)
from ridgepole.schemas import DAY


@dataclass(frozen=True)
class Champion:
    """The production run and its model."""

    run_id: str
    model_name: str
    model: LinearModel

    def score(self, df: DataFrame, run_time: datetime) -> DataFrame:
        """Add the gold table's prediction and metadata columns to a DataFrame of features."""
        return predict(df, self.model).withColumns(
            {
                "champion_run_id": lit(self.run_id),
                "model_name": lit(self.model_name),
                "target_col": lit(self.model.target),
                "created_at": timestamp_lit(run_time),
            }
        )


class ChampionTimeline:
    """Point-in-time lookup of the champion as of each day's scheduled scoring time.

    Validity periods may overlap or have gaps. They are resolved into disjoint date intervals with at most one
    champion each, so a row's champion can be looked up by date without a range join.
    """

    def __init__(self, promotions: DataFrame):
        history = collect_bounded(promotions.drop("promotion_reason"), "promotions")
        change_times = [
            ts for row in history for ts in (row.active_from, row.active_to) if ts
        ]
        self._edges = sorted(set(map(_first_day_due_from, change_times)))
        self.holders: list[Row | None] = [
            None,
            *(_champion_as_of(history, day) for day in self._edges),
        ]

    def stretch(self) -> Column:
        """Return the index into `holders` of the interval containing the row's day."""
        return date_bucket_index(self._edges)

    def run_id(self) -> Column:
        """Return the champion run ID for the row's day, or null if there was no champion."""
        run_ids = lit([row.run_id if row else None for row in self.holders]).cast(
            "array<string>"
        )
        return get(run_ids, self.stretch())


def resolve_champion(
    champions: DataFrame, registry: DataFrame, artifacts: DataFrame
) -> Champion:
    """Return the active champion. Raises unless one exists with a valid model and a known target."""
    active = get_latest_active_promotion(
        with_weights(registered_promotions(champions, registry), artifacts)
    )
    require_target(active.target_col)
    if active.terms is None:
        raise UnusableModelError(
            f"Champion {active.run_id} has no sound model at {active.model_path!r}"
        )
    return Champion(active.run_id, active.model_name, LinearModel.from_record(active))


def score_point_in_time(
    df: DataFrame, champions: DataFrame, registry: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Add `champion_run_id` and `predicted_medv` using the champion as of each row's scheduled scoring time."""
    timeline = ChampionTimeline(
        with_weights(registered_promotions(champions, registry), artifacts)
    )
    models = {
        index: LinearModel.from_record(row)
        for index, row in enumerate(timeline.holders)
        if row and row.terms
    }
    return predict_with_each(df, timeline.stretch(), models).withColumn(
        "champion_run_id", timeline.run_id()
    )


def prediction_provenance(
    gold: DataFrame, champions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count published rows per day and run, flagging whether the run is the point-in-time or the current champion."""
    promotions = registered_promotions(champions, registry)
    published_counts = gold.groupBy(DAY, "champion_run_id").agg(
        count("*").alias("n_rows")
    )
    return published_counts.withColumn(
        "due_run_id", ChampionTimeline(promotions).run_id()
    ).withColumns(
        {
            "by_due_champion": expr("champion_run_id <=> due_run_id"),
            "by_active_champion": col("champion_run_id")
            == get_latest_active_promotion(promotions).run_id,
        }
    )


def _first_day_due_from(moment: datetime) -> date:
    """Return the earliest day whose scheduled scoring time is at or after `moment`."""
    return (moment - SCORING_DELAY - timedelta.resolution).date()


def _champion_as_of(history: list[Row], day: date) -> Row | None:
    active_promotions = (
        row
        for row in history
        if _first_day_due_from(row.active_from) <= day
        and (row.active_to is None or day < _first_day_due_from(row.active_to))
    )
    return max(
        active_promotions,
        key=lambda row: (row.promoted_at, row.champion_id),
        default=None,
    )
