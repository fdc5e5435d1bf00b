"""Reference SQL (DuckDB dialect) for the panel scoring jobs; AUC by explicit pair counting."""

from spark_tabular.plans.panel_sql import CLEAN_PANEL_CTE
from spark_tabular.sources.tables import ALL_LABELS, BINARY_LABELS, SEPSIS_LABEL, TEST_LABELS, VITAL_LABELS


def _m(label: str) -> str:
    return "Lactate" if label == SEPSIS_LABEL else label[len("LABEL_"):]


def _pairs_cte(labels: list[str], vital_zero: bool = False) -> str:
    preds = ", ".join(
        (f'count("{_m(c)}") / 12.0 AS "p_{c}"' if c in BINARY_LABELS else
         (f'coalesce(avg("{_m(c)}"), 0) AS "p_{c}"' if vital_zero else f'avg("{_m(c)}") AS "p_{c}"'))
        for c in labels)
    unions = " UNION ALL ".join(
        f"SELECT pid, '{c}' AS target, \"y_{c}\" AS y, \"p_{c}\" AS p FROM joined" for c in labels)
    return ("WITH " + CLEAN_PANEL_CTE + f",\npreds AS (SELECT pid, max(cohort) AS cohort, {preds} FROM panel GROUP BY pid),\n"
            "truth AS (SELECT DISTINCT * FROM patient_labels),\n"
            "joined AS (SELECT p.*, " + ", ".join(f't."{c}" AS "y_{c}"' for c in labels)
            + " FROM preds p JOIN truth t ON p.pid = t.pid WHERE p.cohort = 'train'),\n"
            f"pairs AS ({unions})")


_AUC_CTE = """,
pos AS (SELECT target, p FROM pairs WHERE y = 1 AND p IS NOT NULL),
neg AS (SELECT target, p FROM pairs WHERE y = 0 AND p IS NOT NULL),
cnt AS (SELECT target, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
        FROM pairs WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY target),
wins AS (SELECT a.target, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS w
         FROM pos a JOIN neg b ON a.target = b.target GROUP BY a.target),
auc AS (SELECT c.target, c.n_pos::BIGINT AS n_pos, c.n_neg::BIGINT AS n_neg,
               CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN w.w / (c.n_pos * c.n_neg) END AS auc
        FROM cnt c LEFT JOIN wins w ON c.target = w.target)"""

LABEL_ROC_AUC_SQL = _pairs_cte(BINARY_LABELS) + _AUC_CTE + "\nSELECT target, n_pos, n_neg, auc FROM auc"

LABEL_ROC_CURVE_SQL = _pairs_cte(["LABEL_Lactate"]) + """,
ok AS (SELECT * FROM pairs WHERE y IS NOT NULL AND p IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS np, count(*) FILTER (WHERE y = 0) AS nn FROM ok),
th AS (SELECT DISTINCT p AS t FROM ok)
SELECT t AS threshold,
       CASE WHEN nn > 0 THEN (SELECT count(*) FROM ok WHERE y = 0 AND p >= t) / nn END AS fpr,
       CASE WHEN np > 0 THEN (SELECT count(*) FROM ok WHERE y = 1 AND p >= t) / np END AS tpr
FROM th, tot"""

_R2_CTE = """,
ok AS (SELECT * FROM pairs WHERE y IS NOT NULL AND p IS NOT NULL),
r2 AS (SELECT target, count(*)::BIGINT AS n, sqrt(avg((y - p) * (y - p))) AS rmse,
              CASE WHEN sum((y - m) * (y - m)) > 0 THEN 1 - sum((y - p) * (y - p)) / sum((y - m) * (y - m))
                   WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END AS r2
       FROM (SELECT *, avg(y) OVER (PARTITION BY target) AS m FROM ok) GROUP BY target)"""

VITAL_REGRESSION_METRICS_SQL = _pairs_cte(VITAL_LABELS) + _R2_CTE + """,
targets AS (SELECT unnest(['""" + "', '".join(VITAL_LABELS) + """']) AS target)
SELECT t.target, coalesce(r.n, 0)::BIGINT AS n, r.rmse, r.r2 FROM targets t LEFT JOIN r2 r ON t.target = r.target"""

PANEL_SUBMISSION_SCORE_SQL = _pairs_cte(ALL_LABELS, vital_zero=True) + _AUC_CTE + _R2_CTE + """
SELECT tests_auc, sepsis_auc, vitals_score, (tests_auc + sepsis_auc + vitals_score) / 3 AS score FROM (
  SELECT (SELECT avg(auc) FROM auc WHERE target IN ('""" + "', '".join(TEST_LABELS) + """')) AS tests_auc,
         (SELECT max(auc) FROM auc WHERE target = '""" + SEPSIS_LABEL + """') AS sepsis_auc,
         (SELECT avg(0.5 + 0.5 * greatest(r2, 0)) FROM r2 WHERE target IN ('""" + "', '".join(VITAL_LABELS) + """')) AS vitals_score)"""

_SUB_COLS = sorted({_m(c) for c in ALL_LABELS})

WRITE_PANEL_SUBMISSION_SQL = (
    "WITH rows AS (SELECT pid, \"Time\", "
    + ", ".join(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' for c in _SUB_COLS)
    + ", cohort FROM (SELECT DISTINCT * FROM patient_steps) WHERE \"Time\" IS NOT NULL),\n"
    "preds AS (SELECT pid, max(cohort) AS cohort, "
    + ", ".join((f'count("{_m(c)}") / 12.0 AS "{c}"' if c in BINARY_LABELS else f'avg("{_m(c)}") AS "{c}"')
                for c in ALL_LABELS)
    + " FROM rows GROUP BY pid)\n"
    "SELECT o.line_no, o.pid, "
    + ", ".join(f"coalesce(printf('%.3f', p.\"{c}\"), '') AS \"{c}\"" for c in ALL_LABELS)
    + " FROM submit_order o LEFT JOIN (SELECT * FROM preds WHERE cohort = 'test') p ON o.pid = p.pid"
)
