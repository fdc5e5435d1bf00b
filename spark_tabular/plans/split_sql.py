"""Reference SQL (DuckDB dialect) for the splits: global ranks by row_number over the hash."""

HASH = "('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"


def _h(seed: int, key: str) -> str:
    return HASH.format(seed=seed, key=key)


TRAIN_TEST_SPLIT_SQL = f"""
WITH u AS (SELECT DISTINCT row_id FROM regress_rows WHERE y IS NOT NULL),
r AS (SELECT row_id, row_number() OVER (ORDER BY {_h(11, 'row_id')}, row_id) - 1 AS rk, count(*) OVER () AS n FROM u)
SELECT row_id, CASE WHEN rk < floor(0.8 * n) THEN 'train' ELSE 'test' END AS part FROM r
"""

ASSIGN_FOLDS_SQL = f"""
WITH u AS (SELECT DISTINCT row_id FROM regress_rows WHERE y IS NOT NULL),
r AS (SELECT row_id, row_number() OVER (ORDER BY {_h(14, 'row_id')}, row_id) - 1 AS rk, count(*) OVER () AS n FROM u),
q AS (SELECT *, n // 10 AS q, n % 10 AS m FROM r)
SELECT row_id, CAST(CASE WHEN rk < m * (q + 1) THEN rk // (q + 1) ELSE m + (rk - m * (q + 1)) // q END AS INTEGER) AS fold FROM q
"""

_LABELLED_STAYS = """
chart AS (SELECT DISTINCT pid FROM patient_steps WHERE cohort = 'train'),
lab AS (SELECT pid, min({label}) AS label FROM patient_labels WHERE {label} IS NOT NULL
        GROUP BY pid HAVING min({label}) = max({label})),
u AS (SELECT * FROM lab WHERE pid IN (SELECT pid FROM chart))"""

STRATIFIED_SPLIT_SQL = "WITH " + _LABELLED_STAYS.format(label="LABEL_Sepsis") + f""",
c AS (SELECT label, count(*) AS n_c, count(*) * 4 // 5 AS base, count(*) * 4 % 5 AS frac FROM u GROUP BY label),
t AS (SELECT floor(0.8 * sum(n_c)) - sum(base) AS extra FROM c),
qt AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY frac DESC, label) <= (SELECT extra FROM t) THEN 1 ELSE 0 END AS quota FROM c),
r AS (SELECT pid, label, row_number() OVER (PARTITION BY label ORDER BY {_h(12, 'pid')}, pid) - 1 AS rk FROM u)
SELECT r.pid, r.label, CASE WHEN rk < quota THEN 'train' ELSE 'validation' END AS part FROM r JOIN qt USING (label)
"""

UNDERSAMPLE_SQL = "WITH " + _LABELLED_STAYS.format(label="LABEL_BaseExcess") + f""",
m AS (SELECT least(count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1)) AS m FROM u),
r AS (SELECT pid, label, row_number() OVER (PARTITION BY label ORDER BY {_h(15, 'pid')}, pid) - 1 AS rk FROM u)
SELECT pid, label FROM r, m WHERE rk < m.m
"""

SAMPLE_EXACT_SQL = f"""
WITH u AS (SELECT DISTINCT item_id FROM item_vectors),
r AS (SELECT item_id, row_number() OVER (ORDER BY {_h(16, 'item_id')}, item_id) - 1 AS rk, count(*) OVER () AS n FROM u)
SELECT item_id FROM r WHERE rk < floor(n / 2)
"""

THREE_WAY_SPLIT_SQL = f"""
WITH u AS (SELECT line_no FROM site_sequences WHERE cohort = 'train' AND active IS NOT NULL),
r AS (SELECT line_no, row_number() OVER (ORDER BY {_h(13, 'line_no')}, line_no) - 1 AS rk, count(*) OVER () AS n FROM u),
c AS (SELECT *, floor(0.8 * n) AS t FROM r)
SELECT line_no, CASE WHEN rk < t THEN 'train' WHEN rk < t + floor((n - t) / 2) THEN 'validation' ELSE 'test' END AS part FROM c
"""

SHUFFLE_ROWS_SQL = f"""
SELECT line_no, (row_number() OVER (ORDER BY {_h(17, 'line_no')}, line_no) - 1)::BIGINT AS pos, sequence, active
FROM site_sequences
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT active, count(*) AS n_rows FROM site_sequences WHERE cohort = 'train' AND active IS NOT NULL GROUP BY active)
SELECT active, n_rows::BIGINT AS n_rows,
       CASE WHEN active = 0 THEN 1.0 ELSE coalesce((SELECT n_rows FROM c WHERE active = 0), 0) / nullif((SELECT n_rows FROM c WHERE active = 1), 0) END AS w_ratio,
       (SELECT sum(n_rows) FROM c) / (2.0 * n_rows) AS w_balanced
FROM c
"""
