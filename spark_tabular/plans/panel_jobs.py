"""Jobs over the hourly patient panel: cleaning, summaries, feature recipes and checks.

Each ``run_*`` function takes a session and the folder holding the raw tables and returns a
DataFrame; side outputs (clean tables, quarantine, fitted statistics) go below the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators.panel import SUMMARY_STATS, SUMMARY_VALUES, by_measure, entity_summary, first_steps, stay_summaries
from spark_tabular.operators.scaling import (
    fit_fills_by, fit_mean_minmax, fit_scales_by, fit_standardizer, minmax_column, scale_by, standardize_column)
from spark_tabular.session import job_dir, run_dir
from spark_tabular.sources.panel import clean_panel, panel_value_columns, quarantined_steps
from spark_tabular.sources.storage import inputs_key, materialize, save_attempt, save_json_rows
from spark_tabular.sources.tables import MEASURES, SERIES_VITALS, read_table


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel (one row per stay and hour) of the raw chart rows in ``data_dir``."""
    return clean_panel(read_table(spark, data_dir, "patient_steps"))


def run_entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stay and measure: how often it was taken, its level, range and trend."""
    return entity_summary(load_panel(spark, data_dir))


def run_ingest_patient_steps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine chart rows without an hour and save the clean panel as a table.

    Both tables are saved once per state of the input files; a rerun or a restart after a stop finds
    the completed tables and returns them unchanged.
    """
    steps = read_table(spark, data_dir, "patient_steps")
    base = out_dir or job_dir(spark, "ingest_patient_steps", inputs_key(spark, f"{data_dir}/patient_steps.parquet"))
    materialize(quarantined_steps(steps), f"{base}/quarantine")
    return materialize(clean_panel(steps), f"{base}/panel")


SUMMARY_FEATURE_ORDER = ["Age"] + [f"{m}_{s}" for s in SUMMARY_STATS for m in MEASURES]


def saved_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stay with its summaries and cohort, saved: the fits and the features all read it."""
    summaries = stay_summaries(load_panel(spark, data_dir), keep=["cohort"])
    return spark.read.parquet(save_attempt(summaries, run_dir(spark, "panel_summary_features", "summary")))


def fit_statistics(summaries: DataFrame, slopes: bool = False, stats_dir: str | None = None) -> dict[str, dict[str, float | None]]:
    """Mean, deviation and fill of each scaled feature of the flagship recipe, fitted on training stays.

    Scaling uses a mean weighted by the measure's count and the unweighted sample standard deviation; missing
    scaled values are filled with the count-weighted mean of the scaled training values. Age is not filled. The
    statistics are saved in ``stats_dir`` if it is given.
    """
    spark = summaries.sparkSession
    values = [f"value_{s}" for s in SUMMARY_STATS if s != "n"] + (["value_slope"] if slopes else [])
    stays = summaries.where(F.col("cohort") == "train")
    train = by_measure(stays).select("measure", "value_n", *values)
    age = fit_standardizer(stays.select(F.col("age").alias("Age")), ["Age"])["Age"]
    # One row per measure: small enough to collect and to broadcast.
    scales = fit_scales_by(train, "measure", values, "value_n")
    scales = spark.createDataFrame(scales.collect(), scales.schema)
    scaled = train.join(F.broadcast(scales), "measure").select("measure", "value_n", *[scale_by(c).alias(c) for c in values])
    fills = fit_fills_by(scaled, "measure", values, "value_n")
    found = {"Age": {**age, "fill": None}}
    found |= {f"{m}_{c.removeprefix('value_')}": {"mean": None, "std": None, "fill": 0.0} for c in values for m in MEASURES}
    for r in scales.join(F.broadcast(fills), "measure").collect():
        for c in values:
            found[f"{r.measure}_{c.removeprefix('value_')}"] = {"mean": r[f"mean_{c}"], "std": r[f"std_{c}"], "fill": r[f"fill_{c}"] or 0.0}
    if stats_dir is not None:
        save_json_rows(spark, [{"feature": f, **s} for f, s in found.items()], stats_dir)
    return found


STATISTICS = "feature string, mean double, std double, fill double"


def apply_statistics(summary: DataFrame, stats: DataFrame, slopes: bool = False) -> DataFrame:
    """The features of summarized stays by the fitted statistics of each feature: one row per stay and feature.

    ``scaled`` is missing where the summary has no value; ``value`` is filled as in training. Counts (``<measure>_n``)
    stay as they are. Other columns of ``summary`` than its measures are kept.
    """
    names = SUMMARY_STATS + (["slope"] if slopes else [])
    of_measure = [F.struct(F.concat("measure", F.lit(f"_{s}")).alias("feature"), F.col(f"value_{s}").alias("x")) for s in names]
    age = F.struct(F.lit("Age").alias("feature"), F.col("age").alias("x"))
    kept = [c for c in summary.columns if c not in ("measure", "age", *SUMMARY_VALUES)]
    rows = summary.select(*kept, F.inline(F.when(F.col("measure") == MEASURES[0], F.array(age, *of_measure)).otherwise(F.array(*of_measure))))
    scaled = F.when(F.col("feature").endswith("_n") | (F.col("std") == 0), F.col("x")).otherwise((F.col("x") - F.col("mean")) / F.col("std"))
    rows = rows.join(F.broadcast(stats), "feature", "left").withColumn("scaled", scaled)
    return rows.select(*kept, "feature", "scaled", F.coalesce("scaled", "fill").alias("value"))


def summary_features_wide(spark: SparkSession, data_dir: str, slopes: bool = False, stats_dir: str | None = None) -> DataFrame:
    """The flagship feature recipe, one row per stay as models take it: summarize, then scale, then fill.

    Columns: pid, cohort, Age and ``<measure>_<statistic>``. Counts (``<measure>_n``) are neither scaled nor filled,
    and Age is scaled but not filled. Test stays use the statistics of training stays (:func:`fit_statistics`).
    """
    summaries = saved_summaries(spark, data_dir)
    fitted = fit_statistics(summaries, slopes, stats_dir)
    names = SUMMARY_STATS + (["slope"] if slopes else [])
    raw = summaries.select("pid", "cohort", F.col("age").alias("Age"),
                           *[F.col(f"value_{s}")[i].alias(f"{m}_{s}") for s in names for i, m in enumerate(MEASURES)])

    def feature(c: str) -> Column:
        return F.coalesce(standardize_column(c, fitted[c]), F.lit(fitted[c]["fill"]).cast("double")).alias(c)

    return raw.select("pid", "cohort", *[F.col(c) if c.endswith("_n") else feature(c) for c in raw.columns[2:]])


def _summary_features(spark: SparkSession, data_dir: str, job: str, slopes: bool) -> DataFrame:
    """Save the fitted statistics and the final feature table of ``job``; returns the saved table."""
    summaries = saved_summaries(spark, data_dir)
    fitted = fit_statistics(summaries, slopes, run_dir(spark, job, "stats"))
    stats = spark.createDataFrame([(f, s["mean"], s["std"], s["fill"]) for f, s in fitted.items()], STATISTICS)
    rows = apply_statistics(by_measure(summaries), stats, slopes).select("pid", "cohort", "feature", "value")
    return spark.read.parquet(save_attempt(rows, run_dir(spark, job, "features")))


def run_panel_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship features in long form: one row per stay and feature (Age and 5 per measure)."""
    return _summary_features(spark, data_dir, "panel_summary_features", slopes=False)


def run_panel_summary_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship features with the trend of each measure as a sixth feature, ``<measure>_slope``,
    scaled and filled like the others."""
    return _summary_features(spark, data_dir, "panel_summary_slopes", slopes=True)


def run_panel_series_features(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Four vitals laid out by step (scaled with training-row statistics, missing as 0), with
    scaled age, raw counts and raw slopes (0 when undefined)."""
    # Other measures are left out before the panel is kept, so they are never read, sorted or held.
    panel = load_panel(spark, data_dir).select("pid", "Time", "cohort", "Age", *SERIES_VITALS).persist()
    vstats = fit_standardizer(panel.where(F.col("cohort") == "train"), SERIES_VITALS)
    scaled = [F.coalesce(standardize_column(v, vstats[v]), F.lit(0.0)).alias(f"_z_{v}") for v in SERIES_VITALS]
    stepped = first_steps(panel.select("pid", "Time", *scaled), steps)
    layout = stepped.groupBy("pid").agg(*[F.max(F.when(F.col("step") == k, F.col(f"_z_{v}"))).alias(f"{v}_{k}")
                                          for v in SERIES_VITALS for k in range(1, steps + 1)])
    aggs = [F.count(v).alias(f"{v}_n") for v in SERIES_VITALS]
    aggs += [F.coalesce(F.regr_slope(F.col(v), F.col("Time").cast("double")), F.lit(0.0)).alias(f"{v}_slope")
             for v in SERIES_VITALS]
    stays = panel.groupBy("pid").agg(F.max("cohort").alias("cohort"), F.avg("Age").alias("_age"), *aggs)
    wide = stays.join(layout, "pid", "left").persist()
    astats = fit_standardizer(wide.where(F.col("cohort") == "train").withColumnRenamed("_age", "Age"), ["Age"])
    save_json_rows(spark, [{"column": c, **s} for c, s in {**vstats, **astats}.items()],
                   run_dir(spark, "panel_series_features", "stats"))
    out = wide.withColumnRenamed("_age", "Age").select(
        "pid", "cohort", standardize_column("Age", astats["Age"]).alias("Age"),
        *[f"{v}_{k}" for v in SERIES_VITALS for k in range(1, steps + 1)],
        *[f"{v}_n" for v in SERIES_VITALS], *[f"{v}_slope" for v in SERIES_VITALS])
    return out


def run_panel_masked_features(spark: SparkSession, data_dir: str, steps: int = 12) -> DataFrame:
    """Mean-fill and min-max scale Age and every measure, flag presence, lay out steps 1..12.

    Output is long: one row per stay, feature and step; steps the stay does not have carry
    missing value and flag.
    """
    panel = load_panel(spark, data_dir).persist()
    features = panel_value_columns()
    stats = fit_mean_minmax(panel.where(F.col("cohort") == "train"), features)
    save_json_rows(spark, [{"column": c, **s} for c, s in stats.items()],
                   run_dir(spark, "panel_masked_features", "stats"))
    # What belongs to the whole stay joins its hours before they become one row per feature.
    stays = panel.groupBy("pid").agg(F.max("cohort").alias("_cohort"),
                                     F.least(F.count(F.lit(1)), F.lit(steps)).cast("int").alias("_m"))
    # Hours are numbered by their keys alone, so the sorts that this takes don't hold the values.
    numbered = first_steps(panel.select("pid", "Time"), steps).join(stays, "pid")
    stepped = panel.join(numbered, ["pid", "Time"])
    per_step = F.array(*[F.struct(F.lit(c).alias("feature"), minmax_column(c, stats[c]).alias("value"),
                                  F.col(c).isNotNull().cast("int").alias("present")) for c in features])
    present = stepped.select("pid", F.col("_cohort").alias("cohort"), F.col("step").cast("int").alias("step"), F.inline(per_step))
    missing = (stays.where(F.col("_m") < steps)
               .select("pid", F.col("_cohort").alias("cohort"), F.explode(F.sequence(F.col("_m") + 1, F.lit(steps))).alias("step"))
               .select("pid", "cohort", "step", F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"),
                       F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("present")))
    return present.unionByName(missing).select("pid", "cohort", "feature", "step", "value", "present")


def run_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, stays, stay-hours and the largest stay, per cohort."""
    steps = read_table(spark, data_dir, "patient_steps")
    per_stay = steps.groupBy("cohort", "pid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("Time").alias("n_steps"))
    return per_stay.groupBy("cohort").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_stays"),
        F.sum("n_steps").cast("long").alias("n_steps"), F.max("n_rows").cast("long").alias("max_rows_per_stay"))


def run_head_entities(spark: SparkSession, data_dir: str, divisor: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """All raw rows of the first 1/divisor of stays by ascending stay id, saved as a table;
    returns the row count of each kept stay."""
    from spark_tabular.operators.ranking import sorted_rank

    steps = read_table(spark, data_dir, "patient_steps")
    stays = steps.groupBy("pid").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = sorted_rank(stays, "pid")
    kept = ranked.where(F.col("rank") < F.floor(F.col("n_units") / divisor)).select("pid", "n_rows")
    target = out_dir or run_dir(spark, "head_entities")
    save_attempt(steps.join(kept.select("pid"), "pid", "left_semi"), target)
    return kept


def check_panel_label_keys(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """Stays with training chart rows but no label ('no_label') and labels without training
    chart rows ('no_chart'); empty when the key sets match."""
    chart = steps.where(F.col("cohort") == "train").select("pid").distinct()
    lab = labels.select("pid").distinct()
    return (chart.join(lab, "pid", "left_anti").withColumn("side", F.lit("no_label"))
            .unionByName(lab.join(chart, "pid", "left_anti").withColumn("side", F.lit("no_chart"))))


class KeyMismatchError(RuntimeError):
    """Raised when feature and label stays differ and the job was not told to proceed."""


def require_matching_keys(steps: DataFrame, labels: DataFrame, proceed: bool = False, show: int = 20) -> DataFrame:
    """Fail with the first offending keys unless ``proceed``; return the mismatch table."""
    mismatch = check_panel_label_keys(steps, labels)
    if not proceed:
        sample = mismatch.orderBy("pid").limit(show).collect()
        if sample:
            raise KeyMismatchError("stays differ between chart rows and labels: "
                                   + ", ".join(f"{r.pid} ({r.side})" for r in sample))
    return mismatch


def run_check_panel_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key check as a table (the calling job decides whether to stop)."""
    return check_panel_label_keys(read_table(spark, data_dir, "patient_steps"),
                                  read_table(spark, data_dir, "patient_labels"))


def run_approx_distinct_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stays per cohort and UTC filing day.

    A HyperLogLog sketch per group (2**16 registers at most, whatever the group holds) merges
    map-side, so only sketches are shuffled. It lists the hashes of a few stays as they are, which makes small
    counts exact; large ones have a relative standard deviation of 0.4%. The
    day comes from epoch seconds and so does not depend on the session time zone.
    """
    steps = read_table(spark, data_dir, "patient_steps")
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("charted_at")) / 86400).cast("int"))
    return steps.groupBy("cohort", day.alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pid", 16)).cast("long").alias("n_stays_approx"))


def run_score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of per-stay mean heart rate in equal-width bins, empty bins included."""
    per_stay = (load_panel(spark, data_dir).groupBy("pid").agg(F.avg("Heartrate").alias("x"))
                .where(F.col("x").isNotNull()))
    from spark_tabular.operators.metrics import equal_width_histogram
    return equal_width_histogram(per_stay, "x", bins)
