"""The three stages of the workflow over one input folder, as lazily built DataFrames.

``Stages`` wires the operators together once: grading, reviewer edits and
oxygen-grade transfer, statistics and publication. Every attribute is a
DataFrame plan built on first use; nothing is collected to the driver. The
whole jobs in :mod:`sondeqc.plans.jobs` write these to the store.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE
from sondeqc.operators import edits as ed
from sondeqc.operators import history as hi
from sondeqc.operators import publish as pub
from sondeqc.operators import stats as st
from sondeqc.operators.readings import K
from sondeqc.session import materialize
from sondeqc.plans.grading import Cleaned, Graded, clean_inputs, convert_fahrenheit, grade, with_csv_files
from sondeqc.sources.tables import Inputs

READING_COLUMNS = ["submission_id", "station_id", "logger_id", "parameter", "seq", "pos", "ts", "date", "value",
                   "grade", "anomaly", "comment"]


@dataclass
class Options:
    zone: str = DEFAULT_ZONE
    org: str = pub.DEFAULT_ORG
    project: str = pub.DEFAULT_PROJECT
    station_suffix: str = pub.DEFAULT_STATION_SUFFIX
    seven_day_span: float = 7.03
    thirty_day_span: float = 30.03
    lookback_seconds: int = hi.LOOKBACK_SECONDS
    lookback_keys: tuple = ("station_id", "parameter")
    oxygen_src: str = "DO"
    oxygen_dst: str = "DOs"
    #: submissions recorded in Fahrenheit: a list of ids or a DataFrame with ``submission_id``
    fahrenheit_submissions: object = field(default_factory=list)
    #: write stage results (graded, graded audits, reviewed) to the checkpoint folder
    materialize: bool = True


class Stages:
    """Lazily built plans of every stage for one input folder."""

    def __init__(self, inp: Inputs, options: Options | None = None):
        self.inp = inp
        self.o = options or Options()

    # ---------------------------------------------------------------- grading
    @cached_property
    def cleaned(self) -> Cleaned:
        c = clean_inputs(self.inp, self.o.zone)
        return convert_fahrenheit(c, self.o.fahrenheit_submissions)

    @cached_property
    def grading(self) -> Graded:
        return grade(self.cleaned, self.o.zone)

    @cached_property
    def graded(self) -> DataFrame:
        """Graded readings, written once to the checkpoint folder (the stage boundary)."""
        return self._keep(self.grading.graded)

    @cached_property
    def graded_audits(self) -> DataFrame:
        return self._keep(self.grading.graded_audits)

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.o.materialize else df

    # ---------------------------------------------------------------- review
    @cached_property
    def grade_rules(self) -> DataFrame:
        return ed.prepare_grade_rules(self.inp.grade_edits, self.o.zone)

    @cached_property
    def audit_rules(self) -> DataFrame:
        return ed.prepare_audit_rules(self.inp.audit_edits, self.o.zone)

    def edited_by(self, kind: str | None) -> DataFrame:
        """Graded readings with the reviewer rules of one kind (``None``: all) applied."""
        return ed.apply_grade_rules(self.graded, ed.select_rules(self.grade_rules, kind))

    @cached_property
    def edited(self) -> DataFrame:
        """Graded readings after all reviewer rules; these cost less to apply again than to write."""
        return self.edited_by(None)

    @cached_property
    def edited_audits(self) -> DataFrame:
        """Graded audits after all reviewer rules, written once: few rows, but moved audits are looked up among all readings."""
        return self._keep(ed.apply_audit_rules(self.graded_audits, self.audit_rules, self.graded))

    @cached_property
    def transferred(self) -> DataFrame:
        """The destination oxygen series after grades were copied from the source series."""
        return self._transfer(self.edited)

    def _transfer(self, readings: DataFrame) -> DataFrame:
        return ed.transfer_grades(readings.select(*READING_COLUMNS), self.o.oxygen_src, self.o.oxygen_dst)

    @cached_property
    def unedited(self) -> DataFrame:
        """Graded readings after the oxygen-grade transfer alone, as they are until a reviewer's rules arrive."""
        return self._keep(ed.replace_series(self.graded.select(*READING_COLUMNS), self._transfer(self.graded), self.o.oxygen_dst))

    @cached_property
    def reviewed(self) -> DataFrame:
        """Graded readings after reviewer edits and the oxygen-grade transfer: the summary input."""
        return self._keep(ed.replace_series(self.edited.select(*READING_COLUMNS), self.transferred, self.o.oxygen_dst))

    # ---------------------------------------------------------------- statistics
    @cached_property
    def screen(self) -> DataFrame:
        """One row per series; read by the statistics, the audit publication and the series counts."""
        return self._keep(st.sufficient_series(self.reviewed))

    @cached_property
    def sufficient(self) -> DataFrame:
        return st.keep_sufficient(self.reviewed, self.screen)

    @cached_property
    def hourly(self) -> DataFrame:
        """Hourly rows, written once: far fewer than the readings, and the daily rows are built from them too."""
        return self._keep(st.hourly_stats(self.sufficient, self.o.zone))

    @cached_property
    def median(self) -> DataFrame:
        return st.daily_median(self.sufficient, self.o.zone)

    @cached_property
    def daily(self) -> DataFrame:
        return self._keep(st.daily_stats(self.hourly, self.median))

    @cached_property
    def moving(self) -> DataFrame:
        return st.moving_averages(self.daily, self.o.seven_day_span, self.o.thirty_day_span)

    @cached_property
    def summary(self) -> DataFrame:
        """Daily summary rows of sufficient series with moving averages and site attributes.

        One row per series-day, written once: the daily table, activities,
        results and groups are all built from it.
        """
        return self._keep(st.daily_summary(self.daily, self.moving, self.cleaned.sites))

    @cached_property
    def deployments(self) -> DataFrame:
        return st.deployment_stats(self.sufficient, self.o.zone)

    # ---------------------------------------------------------------- publication
    @cached_property
    def deploy_dates(self) -> DataFrame:
        return self.edited_audits.groupBy(*K).agg(F.first("deploy_date").alias("deploy_date"))

    @cached_property
    def audits_published(self) -> DataFrame:
        """Edited graded audits of sufficient series."""
        return self.edited_audits.join(self.screen.where("sufficient").select(*K), K, "left_semi")

    @cached_property
    def daily_activities(self) -> DataFrame:
        return pub.daily_activities(self.summary, self.o.org)

    @cached_property
    def daily_results(self) -> DataFrame:
        return pub.daily_results(self.summary, self.inp.parameter_info)

    @cached_property
    def audit_activities(self) -> DataFrame:
        return pub.audit_activities(self.audits_published, self.cleaned.sites, self.o.org, self.o.zone)

    @cached_property
    def audit_results(self) -> DataFrame:
        return pub.audit_results(self.audit_activities, self.inp.parameter_info, self.o.zone)

    @cached_property
    def groups(self) -> DataFrame:
        return pub.activity_groups(self.daily_activities, self.audit_activities, self.deploy_dates)

    @cached_property
    def new_groups(self) -> DataFrame:
        return pub.new_activity_groups(self.daily_activities, self.audit_activities, self.deploy_dates)

    @cached_property
    def split(self) -> DataFrame:
        """Readings marked kept or repeated; written once for the three upload files built from it."""
        return self._keep(pub.split_duplicate_readings(self.reviewed, self.cleaned.sites, self.o.project))

    @cached_property
    def continuous_upload(self) -> DataFrame:
        return pub.continuous_upload(self.split, self.inp.parameter_info, self.o.station_suffix, self.o.zone)

    @cached_property
    def deployment_upload(self) -> DataFrame:
        return pub.deployment_upload(self.continuous_upload, self.cleaned.sites, self.o.project,
                                     self.o.station_suffix, self.o.zone)

    @cached_property
    def audit_upload(self) -> DataFrame:
        # repeated audit rows give identical activities and results: publish each once
        results = self.audit_results.select(*pub.AUDIT_RESULT_COLUMNS).distinct()
        activities = self.audit_activities.select(*pub.AUDIT_ACTIVITY_COLUMNS).distinct()
        return pub.audit_upload(results, activities, self.o.project, self.o.station_suffix, self.o.zone)

    @cached_property
    def daily_upload(self) -> DataFrame:
        return pub.daily_upload(self.daily_results, self.daily_activities, self.o.project, self.o.station_suffix,
                                self.o.zone)

    # ---------------------------------------------------------------- look-back
    @cached_property
    def related(self) -> DataFrame:
        return hi.find_related_submissions(self.reviewed, self.cleaned.audits, self.cleaned.sites,
                                           self.o.lookback_seconds, self.o.lookback_keys)

    @cached_property
    def stitched(self) -> DataFrame:
        return hi.stitch_history(self.sufficient, self._related_of_sufficient, self.reviewed)

    @cached_property
    def _related_of_sufficient(self) -> DataFrame:
        return self.related.join(self.screen.where("sufficient").select(*K), K, "left_semi")

    @cached_property
    def stitched_hourly(self) -> DataFrame:
        return self._keep(st.hourly_stats(self._stitched_series, self.o.zone))

    @cached_property
    def _stitched_series(self) -> DataFrame:
        return self.stitched.withColumnRenamed("origin_submission_id", "_os").drop("origin_logger_id")

    @cached_property
    def stitched_daily(self) -> DataFrame:
        """Daily rows with moving averages computed over the stitched series, before trimming."""
        hourly, stitched = self.stitched_hourly, self._stitched_series
        median = st.daily_median(stitched, self.o.zone)
        daily = self._keep(st.daily_stats(hourly, median))  # both moving means and the join read it
        moving = st.moving_averages(daily, self.o.seven_day_span, self.o.thirty_day_span)
        return daily.join(moving, K + ["date"], "left")

    @cached_property
    def trimmed(self) -> DataFrame:
        return hi.trim_to_deployment(self.stitched_daily, self.sufficient, self.o.zone)

    @cached_property
    def annotated(self) -> DataFrame:
        return hi.annotate_lookback(self.trimmed, self._related_of_sufficient)

    @cached_property
    def lookback_deployments(self) -> DataFrame:
        """Deployment statistics over stitched rows between the first and last graded own reading."""
        ext = hi.series_extents(self.sufficient).select(*K, "t0", "t1")
        rows = self.stitched.join(ext, K).where(F.col("ts").between(F.col("t0"), F.col("t1")))
        return st.deployment_stats(rows, self.o.zone)


class DeliveryStages(Stages):
    """Stages whose series hold the readings of sheets and of CSV files together."""

    @cached_property
    def cleaned(self) -> Cleaned:
        c = convert_fahrenheit(clean_inputs(self.inp, self.o.zone), self.o.fahrenheit_submissions)
        return with_csv_files(c, self.inp.csv_lines, self.o.zone)


class LookbackStages(Stages):
    """Stages whose hourly and daily tables, and all that is published from them, come from stitched series.

    Days before the current deployment are dropped after the statistics are computed.
    """

    @cached_property
    def hourly(self) -> DataFrame:
        return hi.trim_to_deployment(self.stitched_hourly, self.sufficient, self.o.zone)

    @cached_property
    def annotated(self) -> DataFrame:
        return self._keep(hi.annotate_lookback(self.trimmed, self._related_of_sufficient))

    @cached_property
    def summary(self) -> DataFrame:
        moving = ["moving_avg", "window_start", "window_end"]
        return st.daily_summary(self.annotated.drop(*moving), self.annotated.select(*K, "date", *moving), self.cleaned.sites)


class ReviewedStages(LookbackStages):
    """The look-back summary of readings that are already reviewed, for some submissions or for all.

    Series of other submissions still serve as history.
    """

    def __init__(self, base: Stages, reviewed: DataFrame, submissions: DataFrame | None = None):
        super().__init__(base.inp, base.o)
        self.cleaned, self.edited_audits, self.reviewed = base.cleaned, base.edited_audits, reviewed
        self.submissions = submissions

    @cached_property
    def screen(self) -> DataFrame:
        mine = self.reviewed
        if self.submissions is not None:
            mine = mine.join(self.submissions, "submission_id", "left_semi")
        return self._keep(st.sufficient_series(mine))

    @cached_property
    def related(self) -> DataFrame:
        return self._keep(super().related)

    @cached_property
    def depends_on(self) -> DataFrame:
        """Each series with every series whose readings its statistics use (``used_*``), itself included."""
        used = {c: f"used_{c}" for c in K}
        itself = self.reviewed.select(*K).distinct().select(*K, *[F.col(c).alias(u) for c, u in used.items()])
        return itself.unionByName(self.related.select(*K, F.col("related_submission_id").alias("used_submission_id"),
                                                      F.col("related_logger_id").alias("used_logger_id"), F.col("parameter").alias("used_parameter")))
