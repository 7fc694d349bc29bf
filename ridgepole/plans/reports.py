"""Read-only data quality checks and model analyses for a live warehouse."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ridgepole.frames import union_all
from ridgepole.functions.dates import ONE_DAY, DateRange, utc_now
from ridgepole.models import champion, evaluation, regression
from ridgepole.operators import coverage, metrics, profiling, reconciliation, runs
from ridgepole.operators.windows import WEEK_DAYS, WeeklySchedule, rolling_windows
from ridgepole.plans.scoring import active_champion
from ridgepole.schemas import FEATURES, LOG_PRICE, PRICE, VALUES
from ridgepole.sources.layout import (
    ARTIFACTS,
    BRONZE,
    CHAMPIONS,
    FEATURE_STORE,
    GOLD,
    PREDICTION_LOG,
    RAW,
    REGISTRY,
)
from ridgepole.sources.table import TableSpec
from ridgepole.sources.warehouse import Warehouse

STAGES = {
    "derive": (RAW, FEATURE_STORE),
    "sync": (FEATURE_STORE, BRONZE),
    "score": (BRONZE, GOLD),
}


@dataclass(frozen=True)
class Reports:
    """Reports over the days in `period`, one per public method.

    Weekly reports are anchored on the period's last day and every seventh day before it within the period.
    Their training windows extend back before the start of the period.
    """

    warehouse: Warehouse
    period: DateRange

    def missing_days(self) -> DataFrame:
        """Return the days with no loaded data."""
        return coverage.missing_dates(self._all(RAW), self.period)

    def waiting_days(self) -> DataFrame:
        """Return the days present in one layer but missing from the next, labeled with the pending `stage`."""
        return union_all(
            coverage.unprocessed_dates(*map(self._all, layers), self.period).select(
                lit(stage).alias("stage"), "*"
            )
            for stage, layers in STAGES.items()
        )

    def load_latency(self) -> DataFrame:
        """Report rows that arrived too late for their day's scoring run."""
        return coverage.load_latency(self._in_period(RAW))

    def scoring_coverage(self) -> DataFrame:
        """Report unscored rows and orphaned predictions."""
        return reconciliation.scoring_coverage(
            self._in_period(RAW), self._in_period(GOLD)
        )

    def provenance(self) -> DataFrame:
        """Report which run produced each day's predictions, and whether it was or is the champion."""
        return champion.prediction_provenance(
            self._in_period(GOLD), self._all(CHAMPIONS), self._all(REGISTRY)
        )

    def production_error(self) -> DataFrame:
        """Compute the daily and trailing-week error of the published predictions."""
        period_with_lookback = DateRange(
            self.period.start - (reconciliation.TRAILING_DAYS - 1) * ONE_DAY,
            self.period.end,
        )
        gold_df, raw_df = (
            self._all(spec).filter(period_with_lookback.holds()) for spec in (GOLD, RAW)
        )
        return reconciliation.production_error(gold_df, raw_df).filter(
            self.period.holds()
        )

    def error_by_price(self) -> DataFrame:
        """Compute the error and bias of the published predictions by price band."""
        return reconciliation.error_by_price_band(
            self._in_period(GOLD), self._in_period(RAW)
        )

    def rescoring_impact(self) -> DataFrame:
        """Report how rescoring the period with the active champion would change the predictions."""
        rescored_df = active_champion(self.warehouse).score(
            self._in_period(BRONZE), utc_now()
        )
        return reconciliation.rescoring_impact(self._in_period(GOLD), rescored_df)

    def incomplete_rows(self) -> DataFrame:
        """Report the columns whose missing values exclude rows from training, by month."""
        return profiling.incomplete_rows_by_month(
            self._in_period(BRONZE), [*FEATURES, LOG_PRICE]
        )

    def distributions(self) -> DataFrame:
        """Compute the monthly range and quantiles of every measure and of the price."""
        return profiling.distributions_by_month(self._in_period(RAW), VALUES)

    def correlations(self) -> DataFrame:
        """Compute pairwise correlations among the features and the price."""
        return regression.correlations(self._in_period(BRONZE), [*FEATURES, PRICE])

    def drift(self) -> DataFrame:
        """Measure feature drift between each week's training and validation windows."""
        return profiling.feature_drift(self._all(BRONZE), FEATURES, self._schedule())

    def leakage(self) -> DataFrame:
        """Count each week's validation rows whose house also appears in the training data."""
        return profiling.validation_leakage(self._all(BRONZE), self._schedule())

    def backtest(self) -> DataFrame:
        """Backtest the weekly recipe and return its error for each week."""
        return self._study().backtest(self._schedule())

    def window_lengths(self) -> DataFrame:
        """Backtest the weekly recipe with shorter and longer training windows."""
        return self._study().compare_window_lengths(self._schedule())

    def feature_ablation(self) -> DataFrame:
        """Measure the effect of dropping each feature from the last week's retraining."""
        return self._study().leave_out_each_feature(rolling_windows(self.period.end))

    def models_on_same_rows(self) -> DataFrame:
        """Compare every registered model's error with the champion's on the period's rows."""
        models = evaluation.load_usable_models(
            self._all(REGISTRY), self._all(ARTIFACTS)
        )
        return evaluation.compare_on_same_rows(
            self._in_period(BRONZE), models, active_champion(self.warehouse).run_id
        )

    def error_quantiles(self) -> DataFrame:
        """Compute the median and tail quantiles of each run's validation error over the period."""
        return metrics.error_quantiles(self._in_period(PREDICTION_LOG))

    def run_log(self) -> DataFrame:
        """Audit every run across the prediction log, registry, artifacts and champion history, ignoring `period`."""
        return runs.audit_runs(
            *map(self._all, (PREDICTION_LOG, REGISTRY, ARTIFACTS, CHAMPIONS))
        )

    def _all(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read()

    def _in_period(self, spec: TableSpec) -> DataFrame:
        return self._all(spec).filter(self.period.holds())

    def _schedule(self) -> WeeklySchedule:
        offset_days = (self.period.end - self.period.start).days % WEEK_DAYS
        return WeeklySchedule(
            self.period.start + offset_days * ONE_DAY, self.period.end
        )

    def _study(self) -> evaluation.RidgeStudy:
        return evaluation.RidgeStudy(self._all(BRONZE))
