"""Reference SQL (DuckDB dialect) for the sequence jobs."""

from spark_tabular.sources.tables import ALPHABET

_NORM = "upper(regexp_replace(sequence, '^\\s+|\\s+$', '', 'g'))"

INGEST_SITE_SEQUENCES_SQL = f"""
SELECT line_no, {_NORM} AS sequence, active, cohort FROM site_sequences
WHERE sequence IS NOT NULL AND regexp_full_match({_NORM}, '[{ALPHABET}]{{4}}')
  AND (cohort <> 'train' OR active IN (0, 1))
"""

ONE_HOT_SEQUENCES_SQL = (
    "SELECT line_no, [" + ", ".join(
        f"coalesce(CAST(substr({_NORM}, {i}, 1) = '{ch}' AS INTEGER), 0)" for i in range(1, 5) for ch in ALPHABET)
    + "] AS onehot FROM site_sequences")

_SCORE = ("(length(substr(upper(regexp_replace(sequence, '\\s', '', 'g')), 1, 4)) - "
          "length(regexp_replace(substr(upper(regexp_replace(sequence, '\\s', '', 'g')), 1, 4), '[RHKD]', '', 'g'))) / 4.0")

_SCORED = f"""scored AS (SELECT CAST(active AS DOUBLE) AS y, {_SCORE} AS s FROM site_sequences
  WHERE cohort = 'train' AND active IS NOT NULL AND sequence IS NOT NULL)"""

BINARY_LABEL_METRICS_SQL = "WITH " + _SCORED + """,
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE s >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND y = 0) AS fp,
             count(*) FILTER (WHERE s < 0.5 AND y = 1) AS fn, count(*) FILTER (WHERE s < 0.5 AND y = 0) AS tn,
             avg(-(y * ln(least(greatest(s, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(s, 1e-7), 1 - 1e-7)))) AS bce,
             avg(abs(y - s)) AS mae FROM scored)
SELECT n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, (tp + tn) / n AS accuracy,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1, bce, mae FROM c
"""

THRESHOLD_SWEEP_SQL = "WITH " + _SCORED + """,
cuts AS (SELECT range::INTEGER AS i, range / 100 AS cut FROM range(110)),
f AS (SELECT i, cut, count(*) FILTER (WHERE s >= cut AND y = 1) AS tp, count(*) FILTER (WHERE s >= cut AND y = 0) AS fp,
             count(*) FILTER (WHERE s < cut AND y = 1) AS fn FROM cuts LEFT JOIN scored ON TRUE GROUP BY i, cut),
g AS (SELECT i, cut, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM f)
SELECT i, cut, f1, row_number() OVER (ORDER BY f1 DESC, i) = 1 AS best FROM g
"""

SITE_PAIR_ACTIVITY_SQL = f"""
WITH v AS (SELECT * FROM ({INGEST_SITE_SEQUENCES_SQL}) WHERE cohort = 'train'),
s AS (SELECT unnest([1, 2, 3, 4]) AS site)
SELECT a.site AS site_1, substr(sequence, a.site, 1) AS letter_1, b.site AS site_2, substr(sequence, b.site, 1) AS letter_2,
       count(*) AS n_lines, sum(active)::BIGINT AS n_active, avg(active) AS active_share,
       avg(active) / nullif((SELECT avg(active) FROM v), 0) AS lift
FROM v, s a, s b WHERE a.site < b.site GROUP BY ALL
"""
