"""Model evaluation beyond a single validation week: backtesting, cross-validation and model comparison.

The number of scans is independent of the number of models: one pass aggregates moments by slice or fold,
every model is fitted from the merged moments, and a second pass scores each row with its model.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from datetime import date
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, get, lit, pmod
from pyspark.sql.types import StructType

from ridgepole.errors import EmptyInputError, UnusableModelError
from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.dates import ONE_DAY, DateRange, date_bucket_index
from ridgepole.functions.targets import TARGETS
from ridgepole.models.linear import LinearModel, predict_with_each
from ridgepole.models.regression import solve_ridge, summed_squared_error
from ridgepole.models.summaries import (
    Moments,
    Totals,
    compute_moments_by_group,
    compute_moments,
    merge_moments,
    sum_over_batches,
)
from ridgepole.operators.artifacts import with_weights
from ridgepole.operators.champions import PromotionRule
from ridgepole.operators.columns import drop_incomplete
from ridgepole.operators.metrics import error_aggregates
from ridgepole.operators.windows import WEEK_DAYS, WeeklySchedule, TrainValidWindows
from ridgepole.schemas import (
    BOOLEAN,
    DATE,
    DAY,
    DOUBLE,
    FEATURES,
    HOUSE,
    INT,
    LOG_PRICE,
    LONG,
    PRICE,
    TEXT,
    make_schema,
)

# Maximum number of models scored against a batch at once, to bound task memory.
MODELS_PER_BLOCK = 64

# About a month, a quarter, half a year and a year.
TRAINING_WEEKS = (4, 13, 26, 52)


class RidgeStudy:
    """Evaluates one ridge configuration on the complete rows of a feature table."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        target: str = LOG_PRICE,
        alpha: float = 1.0,
    ):
        self.features = features
        self.target = target
        self.alpha = alpha
        self.rows = drop_incomplete(rows, [*features, target])

    def backtest(self, schedule: WeeklySchedule) -> DataFrame:
        """Fit a model for every anchor day and measure its price error on its validation week."""
        train_moments = self._training_by_anchor(schedule)
        train_counts_df = self._training_sizes(
            train_moments, make_schema(anchor_day=DATE, n_train=LONG)
        )
        metrics_df = self._weekly_errors(schedule, self._fit_each(train_moments))
        return train_counts_df.join(metrics_df, "anchor_day", "left").fillna(
            0, "n_valid"
        )

    def replay_lifecycle(
        self, schedule: WeeklySchedule, rule: PromotionRule = PromotionRule()
    ) -> DataFrame:
        """Simulate weekly retraining and promotion, and return the daily error of the active champion."""
        models = self._fit_each(self._training_by_anchor(schedule))
        weekly_df = self._weekly_errors(schedule, models).select(
            "anchor_day", "rmse_medv"
        )
        candidates = sorted(
            collect_bounded(weekly_df.filter("rmse_medv IS NOT NULL"), "weeks")
        )
        promoted = [
            decision.candidate
            for decision in rule.replay(candidates)
            if decision.promoted
        ]
        champion_index = date_bucket_index(promoted) - 1
        served_df = self.rows.filter(
            col(DAY) >= min(promoted) if promoted else lit(False)
        )
        errors_df = _price_errors(
            served_df,
            champion_index,
            {i: models[anchor] for i, anchor in enumerate(promoted)},
        )
        daily_df = errors_df.groupBy(DAY).agg(
            F.count("*").alias("n_rows"), *error_aggregates(suffix="_medv")
        )
        champion_anchor = get(lit(promoted).cast("array<date>"), champion_index)
        return daily_df.select(
            DAY, champion_anchor.alias("champion_anchor"), "n_rows", "rmse_medv"
        )

    def cross_validate_by_house(self, folds: int = 5) -> DataFrame:
        """Measure the price error with grouped k-fold cross-validation, keeping each house in a single fold."""
        fold = pmod(HOUSE, lit(folds)).cast("int")
        fold_moments = compute_moments_by_group(
            self.rows, [*self.features, self.target], fold
        )
        train_moments = {
            held_out: merge_moments(
                moments
                for fold_id, moments in fold_moments.items()
                if fold_id != held_out
            )
            for held_out in range(folds)
        }
        errors_df = _price_errors(self.rows, fold, self._fit_each(train_moments))
        metrics_df = errors_df.groupBy(fold.alias("fold")).agg(
            F.count("*").alias("n_valid"),
            count_distinct(HOUSE).alias("valid_houses"),
            *error_aggregates(suffix="_medv"),
        )
        train_counts_df = self._training_sizes(
            train_moments, make_schema(fold=INT, n_train=LONG)
        )
        return train_counts_df.join(metrics_df, "fold", "left").fillna(
            0, ["n_valid", "valid_houses"]
        )

    def leave_out_each_feature(self, windows: TrainValidWindows) -> DataFrame:
        """Refit without each feature in turn and report the increase in validation RMSE on the target's scale."""
        columns = [*self.features, self.target]
        train, valid = (
            compute_moments(self.rows.filter(window.holds()), columns)
            for window in (windows.train, windows.valid)
        )
        if not (train and valid):
            raise EmptyInputError(
                "Both the training and the validation window need a complete row"
            )

        def compute_rmse_without(excluded: str | None) -> float:
            selected = [name for name in columns if name != excluded]
            model = solve_ridge(
                train.select([*map(columns.index, selected)]),
                selected[:-1],
                self.target,
                self.alpha,
            )
            return math.sqrt(
                summed_squared_error(model, valid, self.features) / valid.count
            )

        metrics = [(name, compute_rmse_without(name)) for name in self.features]
        report_df = create_local_df(
            self.rows.sparkSession,
            metrics,
            make_schema(feature=TEXT, rmse_without=DOUBLE),
        )
        return report_df.withColumn(
            "rmse_rise", col("rmse_without") - compute_rmse_without(None)
        )

    def compare_window_lengths(
        self, schedule: WeeklySchedule, lengths: Sequence[int] = TRAINING_WEEKS
    ) -> DataFrame:
        """Backtest each training window length, in weeks, and report its pooled RMSE on the target's scale.

        All lengths are evaluated on the same validation weeks: those where even the shortest window has training data.
        """
        date_range = DateRange(
            schedule.validated.start - max(lengths) * WEEK_DAYS * ONE_DAY,
            schedule.validated.end,
        )
        weekly_moments = compute_moments_by_group(
            self.rows.filter(date_range.holds()),
            [*self.features, self.target],
            schedule.week_number(),
        )

        def get_train_moments(week: int, length: int) -> Moments | None:
            return merge_moments(
                weekly_moments[i]
                for i in range(week - length, week)
                if i in weekly_moments
            )

        valid_weeks = [
            week
            for week in sorted(weekly_moments)
            if week >= 0 and get_train_moments(week, min(lengths))
        ]
        n_valid = sum(weekly_moments[week].count for week in valid_weeks)

        def compute_rmse(length: int) -> float | None:
            models = self._fit_each(
                {week: get_train_moments(week, length) for week in valid_weeks}
            )
            sse = sum(
                summed_squared_error(models[week], weekly_moments[week], self.features)
                for week in valid_weeks
            )
            return math.sqrt(sse / n_valid) if valid_weeks else None

        return create_local_df(
            self.rows.sparkSession,
            [
                (length, len(valid_weeks), n_valid, compute_rmse(length))
                for length in lengths
            ],
            make_schema(train_weeks=INT, valid_weeks=LONG, n_valid=LONG, rmse=DOUBLE),
        )

    def _training_by_anchor(
        self, schedule: WeeklySchedule
    ) -> dict[date, Moments | None]:
        in_range_df = self.rows.filter(schedule.span.holds())
        slice_moments = compute_moments_by_group(
            in_range_df, [*self.features, self.target], schedule.slice_number()
        )
        return {
            anchor: merge_moments(
                slice_moments[i]
                for i in schedule.slices_of(windows.train)
                if i in slice_moments
            )
            for anchor, windows in schedule.windows.items()
        }

    def _fit_each(
        self, train_moments: Mapping[Hashable, Moments | None]
    ) -> dict[Hashable, LinearModel]:
        return {
            key: solve_ridge(moments, self.features, self.target, self.alpha)
            for key, moments in train_moments.items()
            if moments
        }

    def _training_sizes(
        self, train_moments: Mapping[Hashable, Moments | None], schema: StructType
    ) -> DataFrame:
        counts = [
            (key, moments.count if moments else 0)
            for key, moments in train_moments.items()
        ]
        return create_local_df(self.rows.sparkSession, counts, schema)

    def _weekly_errors(
        self, schedule: WeeklySchedule, models: Mapping[date, LinearModel]
    ) -> DataFrame:
        models_by_week = {
            week: models[anchor]
            for week, anchor in enumerate(schedule.windows)
            if anchor in models
        }
        errors_df = _price_errors(
            self.rows.filter(schedule.validated.holds()),
            schedule.week_number(),
            models_by_week,
        )
        return errors_df.groupBy(schedule.next_anchor().alias("anchor_day")).agg(
            F.count("*").alias("n_valid"), *error_aggregates(suffix="_medv")
        )


def load_usable_models(
    registry_df: DataFrame, artifacts_df: DataFrame
) -> dict[str, LinearModel]:
    """Load every registered model that has a valid artifact and a known target, keyed by run ID."""
    runs_df = registry_df.filter(col("target_col").isin(*TARGETS)).select(
        "run_id", "target_col", "model_path"
    )
    models_df = with_weights(runs_df, artifacts_df).filter("terms IS NOT NULL")
    return {
        row.run_id: LinearModel.from_record(row)
        for row in collect_bounded(models_df, "registered models")
    }


def compare_on_same_rows(
    rows: DataFrame,
    models: Mapping[str, LinearModel],
    champion_id: str,
    rule: PromotionRule = PromotionRule(),
) -> DataFrame:
    """Evaluate all models on the same complete rows, which is fairer than using each model's own validation week.

    Each batch is multiplied by the coefficient matrix, so rows are not duplicated per model.
    """
    if champion_id not in models:
        raise UnusableModelError(
            f"Champion {champion_id} is not among the models that can score"
        )
    blocks = _coefficient_blocks(models)

    def aggregate_batch(batch: np.ndarray) -> Totals:
        sums: Totals = {"count": batch.shape[1]}
        for run_ids, to_price, coefficients in blocks:
            errors = (
                to_price(coefficients[:, 1:] @ batch[1:] + coefficients[:, :1])
                - batch[0]
            )
            sums[run_ids] = np.column_stack(
                [np.abs(errors).sum(axis=1), np.einsum("ij,ij->i", errors, errors)]
            )
        return sums

    columns = [PRICE, *FEATURES]
    totals = sum_over_batches(drop_incomplete(rows, columns), columns, aggregate_batch)
    count = totals.pop("count", 0)
    if not count:
        raise EmptyInputError("There is no complete row to compare the models on")
    metrics = {
        run_id: (abs_error_sum / count, (squared_error_sum / count) ** 0.5)
        for run_ids, sums in totals.items()
        for run_id, (abs_error_sum, squared_error_sum) in zip(
            run_ids, sums.tolist(), strict=True
        )
    }
    cutoff = metrics[champion_id][1] * rule.factor
    return create_local_df(
        rows.sparkSession,
        [
            (run_id, count, mae, rmse, run_id == champion_id, rmse < cutoff)
            for run_id, (mae, rmse) in metrics.items()
        ],
        make_schema(
            run_id=TEXT,
            n_rows=LONG,
            mae_medv=DOUBLE,
            rmse_medv=DOUBLE,
            is_champion=BOOLEAN,
            qualifies=BOOLEAN,
        ),
    )


def _price_errors(
    rows: DataFrame, model_key: Column, models: Mapping[int, LinearModel]
) -> DataFrame:
    predictions_df = predict_with_each(rows, model_key, models, complete=True)
    return predictions_df.withColumn("error", col("predicted_medv") - col(PRICE))


def _coefficient_blocks(models: Mapping[str, LinearModel]) -> list[tuple]:
    """Batch models by target into blocks of (run IDs, price conversion, coefficient matrix with one row per model)."""
    blocks = []
    for name, target in TARGETS.items():
        target_run_ids = [
            run_id for run_id, model in models.items() if model.target == name
        ]
        for run_ids in batched(target_run_ids, MODELS_PER_BLOCK):
            unscaled = (models[run_id].unscaled() for run_id in run_ids)
            matrix = [
                [intercept, *(slopes.get(feature, 0.0) for feature in FEATURES)]
                for intercept, slopes in unscaled
            ]
            blocks.append((run_ids, target.to_price, np.array(matrix)))
    return blocks
