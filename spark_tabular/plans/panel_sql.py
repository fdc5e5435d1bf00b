"""Reference SQL (DuckDB dialect) for the panel jobs, used by the tests as an independent answer.

Every statement reads the raw ``patient_steps`` (and ``patient_labels``) views and rebuilds
the clean panel with an aggregate over the latest filings, a different route from the Spark jobs.
"""

from spark_tabular.sources.tables import MEASURES

_VALUES = ["Age", *MEASURES]


def _q(c: str) -> str:
    return f'"{c}"'


CLEAN_PANEL_CTE = (
    "raw AS (SELECT pid, \"Time\", "
    + ", ".join(f"CASE WHEN isnan({_q(c)}) THEN NULL ELSE {_q(c)} END AS {_q(c)}" for c in _VALUES)
    + ", cohort, charted_at FROM patient_steps WHERE \"Time\" IS NOT NULL),\n"
    "latest AS (SELECT *, max(charted_at) OVER (PARTITION BY pid, \"Time\") AS _t FROM raw),\n"
    "panel AS (SELECT pid, \"Time\", "
    + ", ".join(f"max({_q(c)}) AS {_q(c)}" for c in _VALUES)
    + ", max(cohort) AS cohort, max(charted_at) AS charted_at FROM latest WHERE charted_at = _t GROUP BY pid, \"Time\")"
)

ENTITY_SUMMARY_SQL = (
    "WITH " + CLEAN_PANEL_CTE + ",\nwide AS (SELECT pid, avg(Age) AS age, "
    + ", ".join(
        f"count({_q(m)}) / 12.0 AS {_q(m + '_n')}, avg({_q(m)}) AS {_q(m + '_avg')}, "
        f"min({_q(m)}) AS {_q(m + '_min')}, max({_q(m)}) AS {_q(m + '_max')}, "
        f"CASE WHEN regr_sxx({_q(m)}, \"Time\") > 0 THEN regr_slope({_q(m)}, \"Time\") END AS {_q(m + '_slope')}"
        for m in MEASURES)
    + " FROM panel GROUP BY pid)\n"
    + "\nUNION ALL\n".join(
        f"SELECT pid, '{m}' AS measure, age, {_q(m + '_n')} AS value_n, {_q(m + '_avg')} AS value_avg, "
        f"{_q(m + '_min')} AS value_min, {_q(m + '_max')} AS value_max, "
        f"{_q(m + '_max')} - {_q(m + '_min')} AS value_diff, {_q(m + '_slope')} AS value_slope FROM wide"
        for m in MEASURES)
)

CLEAN_PANEL_SQL = "WITH " + CLEAN_PANEL_CTE + "\nSELECT * FROM panel"


def _weight(f: str) -> str:
    return "1.0" if f == "Age" else _q(f.rsplit("_", 1)[0] + "_n")


def _scaled(f: str) -> str:
    return (f"CASE WHEN s.{_q('sd_' + f)} IS NULL THEN NULL WHEN s.{_q('sd_' + f)} = 0 THEN w.{_q(f)} "
            f"ELSE (w.{_q(f)} - s.{_q('mu_' + f)}) / s.{_q('sd_' + f)} END")


def _summary_features_sql(stats: list[str]) -> str:
    features = ["Age"] + [f"{m}_{s}" for s in stats for m in MEASURES]
    scaled_features = [f for f in features if not f.endswith("_n")]
    return (
        "WITH " + CLEAN_PANEL_CTE + ",\nwide0 AS (SELECT pid, max(cohort) AS cohort, avg(Age) AS Age, "
        + ", ".join(
            f"count({_q(m)}) / 12.0 AS {_q(m + '_n')}, avg({_q(m)}) AS {_q(m + '_avg')}, "
            f"min({_q(m)}) AS {_q(m + '_min')}, max({_q(m)}) AS {_q(m + '_max')}, "
            f"CASE WHEN count({_q(m)}) > 1 AND min({_q(m)}) = max({_q(m)}) THEN 0 "
            f"WHEN count({_q(m)}) > 1 THEN regr_slope({_q(m)}, \"Time\") END AS {_q(m + '_slope')}"
            for m in MEASURES)
        + " FROM panel GROUP BY pid),\nwide AS (SELECT *, "
        + ", ".join(f"{_q(m + '_max')} - {_q(m + '_min')} AS {_q(m + '_diff')}" for m in MEASURES)
        + " FROM wide0),\nstats AS (SELECT "
        + ", ".join(
            f"sum({_weight(f)} * {_q(f)}) / nullif(sum(CASE WHEN {_q(f)} IS NOT NULL THEN {_weight(f)} END), 0) "
            f"AS {_q('mu_' + f)}, stddev_samp({_q(f)}) AS {_q('sd_' + f)}"
            for f in scaled_features)
        + " FROM wide WHERE cohort = 'train'),\nscaled AS (SELECT w.pid, w.cohort, "
        + ", ".join(f"w.{_q(f)}" for f in features if f.endswith("_n")) + ", "
        + ", ".join(f"{_scaled(f)} AS {_q(f)}" for f in scaled_features)
        + " FROM wide w, stats s),\nfills AS (SELECT "
        + ", ".join(
            f"coalesce(sum({_weight(f)} * coalesce({_q(f)}, 0)) / nullif(sum({_weight(f)}), 0), 0) AS {_q('fill_' + f)}"
            for f in scaled_features if f != "Age")
        + " FROM scaled WHERE cohort = 'train')\n"
        + "\nUNION ALL\n".join(
            (f"SELECT c.pid, c.cohort, '{f}' AS feature, c.{_q(f)} AS value FROM scaled c"
             if f == "Age" or f.endswith("_n") else
             f"SELECT c.pid, c.cohort, '{f}' AS feature, coalesce(c.{_q(f)}, fl.{_q('fill_' + f)}) AS value "
             f"FROM scaled c, fills fl")
            for f in features))


def _feature_drift_sql() -> str:
    """Takes the scaled features of the query above before they are filled."""
    scaled = _summary_features_sql(["n", "avg", "min", "max", "diff"]).split(",\nfills AS")[0]
    features = ["Age"] + [f"{m}_{s}" for s in ("avg", "min", "max", "diff") for m in MEASURES]
    return scaled + """,
long AS (""" + " UNION ALL ".join(f"SELECT pid, '{f}' AS feature, {_q(f)} AS x FROM scaled WHERE cohort = 'test'" for f in features) + """),
months AS (SELECT pid, strftime(min(charted_at), '%Y-%m') AS month FROM patient_steps WHERE "Time" IS NOT NULL GROUP BY pid)
SELECT month, feature, count(*) AS n_stays, avg((x IS NULL)::INT) AS missing_share, avg(x) AS mean_shift, stddev_samp(x) AS spread,
       avg((abs(x) > 3)::INT) AS outside_share
FROM long JOIN months USING (pid) GROUP BY month, feature"""


PANEL_SUMMARY_FEATURES_SQL = _summary_features_sql(["n", "avg", "min", "max", "diff"])
FEATURE_DRIFT_SQL = _feature_drift_sql()
PANEL_SUMMARY_SLOPES_SQL = _summary_features_sql(["n", "avg", "min", "max", "diff", "slope"])

DISTINCT_ENTITIES_SQL = """
WITH per_stay AS (
  SELECT cohort, pid, count(*) AS n_rows, count(DISTINCT "Time") AS n_steps
  FROM patient_steps GROUP BY cohort, pid)
SELECT cohort, sum(n_rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_stays,
       sum(n_steps)::BIGINT AS n_steps, max(n_rows)::BIGINT AS max_rows_per_stay
FROM per_stay GROUP BY cohort
"""

HEAD_ENTITIES_SQL = """
WITH stays AS (SELECT DISTINCT pid FROM patient_steps),
ranked AS (SELECT pid, row_number() OVER (ORDER BY pid) - 1 AS r, count(*) OVER () AS d FROM stays)
SELECT s.pid, count(*)::BIGINT AS n_rows
FROM patient_steps s JOIN ranked r ON s.pid = r.pid
WHERE r.r < floor(r.d / 10)
GROUP BY s.pid
"""

CHECK_PANEL_LABEL_KEYS_SQL = """
WITH chart AS (SELECT DISTINCT pid FROM patient_steps WHERE cohort = 'train'),
lab AS (SELECT DISTINCT pid FROM patient_labels)
SELECT pid, 'no_label' AS side FROM chart WHERE pid NOT IN (SELECT pid FROM lab)
UNION ALL
SELECT pid, 'no_chart' AS side FROM lab WHERE pid NOT IN (SELECT pid FROM chart)
"""

SCORE_HISTOGRAM_SQL = "WITH " + CLEAN_PANEL_CTE + """,
vals AS (SELECT pid, avg(Heartrate) AS x FROM panel GROUP BY pid HAVING count(Heartrate) > 0),
bounds AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM vals),
binned AS (SELECT CASE WHEN hi0 = lo0 THEN 0 ELSE least(floor(20 * (x - lo0) / (hi0 - lo0)), 19) END AS bin
           FROM vals, bounds),
bins AS (SELECT range::INTEGER AS bin FROM range(20))
SELECT b.bin, lo0 + b.bin * (hi0 - lo0) / 20 AS lo, lo0 + (b.bin + 1) * (hi0 - lo0) / 20 AS hi,
       (SELECT count(*) FROM binned x WHERE x.bin = b.bin)::BIGINT AS n
FROM bins b, bounds
"""

STREAMING_HOURLY_CHART_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, charted_at) AS window_start, count(*)::BIGINT AS n_rows,
       count(DISTINCT pid)::BIGINT AS n_stays, count(*) FILTER (WHERE Heartrate IS NOT NULL AND NOT isnan(Heartrate))::BIGINT AS n_heartrate
FROM patient_steps GROUP BY 1
"""

# Adds to the summary how many rows were filed more than 48 hours after the stay's filing before.
ENTITY_SUMMARY_LATE_SQL = f"""
WITH t AS (SELECT pid, charted_at, count(*) AS n FROM patient_steps WHERE Time IS NOT NULL GROUP BY ALL),
g AS (SELECT *, charted_at - lag(charted_at) OVER (PARTITION BY pid ORDER BY charted_at) > INTERVAL 48 HOUR AS late FROM t),
l AS (SELECT pid, coalesce(sum(n) FILTER (WHERE late), 0)::BIGINT AS late_rows FROM g GROUP BY pid)
SELECT s.*, late_rows FROM ({ENTITY_SUMMARY_SQL}) s JOIN l USING (pid)
"""
