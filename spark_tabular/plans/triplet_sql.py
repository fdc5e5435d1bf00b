"""Reference SQL (DuckDB dialect) for the triplet and vector jobs."""

_V0 = "v0 AS (SELECT item_id, any_value(vector) AS vector FROM item_vectors WHERE variant = 0 GROUP BY item_id)"


def _d(u: str, v: str) -> str:
    return (f"CASE WHEN {u} IS NULL OR {v} IS NULL THEN NULL ELSE "
            f"list_sum(list_transform(list_zip({u}, {v}), lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) ** 2)) END")


ITEM_DISTANCES = f"""{_V0},
j AS (SELECT t.triplet_id, t.cohort, va.vector AS va, vb.vector AS vb, vc.vector AS vc
      FROM item_triplets t LEFT JOIN v0 va ON t.a = va.item_id LEFT JOIN v0 vb ON t.b = vb.item_id
      LEFT JOIN v0 vc ON t.c = vc.item_id),
d AS (SELECT triplet_id, cohort, {_d('va', 'vb')} AS d_ab, {_d('va', 'vc')} AS d_ac, {_d('vb', 'vc')} AS d_bc FROM j)"""

GATHER_TRIPLETS_SQL = f"WITH {ITEM_DISTANCES} SELECT triplet_id, cohort, va, vb, vc FROM j"

TRIPLET_DISTANCES_SQL = f"WITH {ITEM_DISTANCES} SELECT triplet_id, d_ab, d_ac, d_bc FROM d"

PREDICT_BY_DISTANCE_SQL = f"""WITH {ITEM_DISTANCES}
SELECT triplet_id, CASE WHEN d_ab IS NULL OR d_ac IS NULL THEN NULL WHEN d_ab < d_ac THEN 1 ELSE 0 END::INTEGER AS pred FROM d"""

TRIPLET_LOSSES_SQL = f"""WITH {ITEM_DISTANCES}
SELECT count(*)::BIGINT AS n, avg(greatest(d_ab - d_ac + 0.5, 0)) AS loss,
       avg(greatest(d_ab - (d_ac + d_bc) / 2 + 1, 0)) AS sym_loss, avg(CASE WHEN d_ab < d_ac THEN 1.0 ELSE 0.0 END) AS acc
FROM d WHERE cohort = 'train' AND d_ab IS NOT NULL AND d_ac IS NOT NULL AND d_bc IS NOT NULL"""

MIRROR_TRIPLETS_SQL = """
SELECT triplet_id, a, b, c, 1 AS label FROM item_triplets WHERE cohort = 'train'
UNION ALL SELECT triplet_id, a, c AS b, b AS c, 0 AS label FROM item_triplets WHERE cohort = 'train'"""

_H = "('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"

FLIP_TRIPLETS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY {_H.format(seed=21, key='triplet_id')}, triplet_id) - 1 AS rk,
                  count(*) OVER () AS n FROM item_triplets WHERE cohort = 'train')
SELECT triplet_id, a, CASE WHEN rk < floor(n / 2) THEN b ELSE c END AS b, CASE WHEN rk < floor(n / 2) THEN c ELSE b END AS c,
       CASE WHEN rk < floor(n / 2) THEN 1 ELSE 0 END AS label FROM r"""

EXPAND_AUGMENTED_SQL = """
WITH v AS (SELECT item_id, variant, any_value(vector) AS vector FROM item_vectors GROUP BY item_id, variant),
t AS (SELECT triplet_id, a, b, c, unnest(range(6))::INTEGER AS variant FROM item_triplets WHERE cohort = 'train')
SELECT t.triplet_id, t.variant, va.vector AS va, vb.vector AS vb, vc.vector AS vc FROM t
LEFT JOIN v va ON t.a = va.item_id AND t.variant = va.variant
LEFT JOIN v vb ON t.b = vb.item_id AND t.variant = vb.variant
LEFT JOIN v vc ON t.c = vc.item_id AND t.variant = vc.variant"""

ITEM_DISJOINT_SPLIT_SQL = f"""
WITH u AS (SELECT DISTINCT item_id FROM item_vectors),
r AS (SELECT item_id, row_number() OVER (ORDER BY {_H.format(seed=16, key='item_id')}, item_id) - 1 AS rk, count(*) OVER () AS n FROM u),
items AS (SELECT item_id FROM r WHERE rk < floor(n / 2)),
t AS (SELECT triplet_id, (a IN (SELECT item_id FROM items))::INT + (b IN (SELECT item_id FROM items))::INT
                         + (c IN (SELECT item_id FROM items))::INT AS n_in FROM item_triplets WHERE cohort = 'train'),
h AS (SELECT triplet_id, row_number() OVER (ORDER BY {_H.format(seed=22, key='triplet_id')}, triplet_id) - 1 AS rk,
             count(*) OVER () AS m FROM t WHERE n_in = 0)
SELECT triplet_id, 'train' AS part FROM t WHERE n_in = 3
UNION ALL SELECT triplet_id, CASE WHEN rk < floor(m / 2) THEN 'validation' ELSE 'test' END AS part FROM h"""

DISTINCT_MEMBERS_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY triplet_id) - 1 AS rk FROM item_triplets),
s AS (SELECT a AS item_id, 3 * rk AS p FROM r UNION ALL SELECT b, 3 * rk + 1 FROM r UNION ALL SELECT c, 3 * rk + 2 FROM r)
SELECT item_id, min(p)::BIGINT AS first_pos, count(*)::BIGINT AS n_uses FROM s GROUP BY item_id"""

CHECK_DENSE_ITEM_IDS_SQL = """
WITH u AS (SELECT DISTINCT item_id FROM item_vectors)
SELECT count(*)::BIGINT AS n, min(item_id) AS min_id, max(item_id) AS max_id,
       min(item_id) = 0 AND max(item_id) = count(*) - 1 AS dense FROM u"""

L2_NORMALIZE_VECTORS_SQL = f"""WITH {_V0},
n AS (SELECT item_id, vector, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS len FROM v0)
SELECT item_id, CASE WHEN len > 0 THEN list_transform(vector, lambda x: x::DOUBLE / len)
                     ELSE list_transform(vector, lambda x: x::DOUBLE * 0) END AS vector_n FROM n"""

STANDARDIZE_VECTORS_SQL = f"""WITH {_V0},
e AS (SELECT item_id, unnest(range(len(vector))) AS p, unnest(vector)::DOUBLE AS x FROM v0),
s AS (SELECT p, avg(x) AS m, stddev_pop(x) AS sd FROM e GROUP BY p)
SELECT item_id, list(CASE WHEN sd > 0 THEN (x - m) / sd ELSE 0.0 END ORDER BY e.p) AS vector_z
FROM e JOIN s ON e.p = s.p GROUP BY item_id"""

VECTORS_TO_WIDE_SQL = f"""WITH {_V0}
SELECT item_id, (unnest(range(len(vector))) + 1)::INTEGER AS position, unnest(vector) AS value FROM v0"""

READ_TRIPLET_LINES_SQL = """
SELECT (row_number() OVER (ORDER BY triplet_id) - 1)::BIGINT AS line_no, a, b, c FROM item_triplets"""

INGEST_ITEM_VECTORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM item_vectors),
v AS (SELECT * FROM d WHERE len(vector) = 128 AND variant BETWEEN 0 AND 5
      AND NOT list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))))
SELECT item_id, variant, min(vector) AS vector FROM v GROUP BY item_id, variant HAVING count(DISTINCT vector) = 1"""
