"""Jobs over item embeddings and similarity triplets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.operators import triplets as trip
from spark_tabular.operators import vectors as vec
from spark_tabular.operators.ranking import sorted_rank
from spark_tabular.operators.splits import sample_exact
from spark_tabular.session import job_dir, run_dir
from spark_tabular.sources.storage import inputs_key, materialize, save_attempt, save_json_rows, write_lines
from spark_tabular.sources.tables import read_table
from spark_tabular.sources.text_lines import parse_id, read_numbered_lines

log = logging.getLogger(__name__)
MEMBERS = {"a": "va", "b": "vb", "c": "vc"}
DIM = 128


def load_vectors(spark: SparkSession, data_dir: str, variant: int | None = 0) -> DataFrame:
    return vec.item_vectors(read_table(spark, data_dir, "item_vectors"), variant)


def load_triplets(spark: SparkSession, data_dir: str, cohort: str | None = None) -> DataFrame:
    t = read_table(spark, data_dir, "item_triplets")
    return t if cohort is None else t.where(F.col("cohort") == cohort)


def run_gather_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triplet with the variant-0 vectors of A, B and C (NULL when missing)."""
    t = load_triplets(spark, data_dir).select("triplet_id", "cohort", "a", "b", "c")
    return trip.attach_vectors(t, load_vectors(spark, data_dir), MEMBERS).select(
        "triplet_id", "cohort", "va", "vb", "vc")


def triplet_distance_table(spark: SparkSession, data_dir: str, cohort: str | None = None) -> DataFrame:
    t = load_triplets(spark, data_dir, cohort).select("triplet_id", "a", "b", "c")
    return trip.distances(trip.attach_vectors(t, load_vectors(spark, data_dir), MEMBERS))


def run_triplet_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distances A-B, A-C and B-C per triplet."""
    return triplet_distance_table(spark, data_dir).select("triplet_id", "d_ab", "d_ac", "d_bc")


def run_predict_by_distance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """1 when A is closer to B than to C; one 0/1 per line written in triplet_id order."""
    d = triplet_distance_table(spark, data_dir)
    preds = d.select("triplet_id", trip.closer_to_b(F.col("d_ab"), F.col("d_ac")).alias("pred"))
    target = out_dir or run_dir(spark, "predict_by_distance")
    # Saved once: the vectors move to the triplets for the table, not again for the sorted lines.
    preds = spark.read.parquet(save_attempt(preds, target + "/table"))
    write_lines(preds, "pred", ["triplet_id"], target)
    return preds


def run_triplet_losses(spark: SparkSession, data_dir: str, margin: float = 0.5, sym_margin: float = 1.0) -> DataFrame:
    """Margin loss, symmetric loss and distance accuracy over training triplets."""
    d = triplet_distance_table(spark, data_dir, "train").where(
        F.col("d_ab").isNotNull() & F.col("d_ac").isNotNull() & F.col("d_bc").isNotNull())
    agg = d.agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.greatest(F.col("d_ab") - F.col("d_ac") + margin, F.lit(0.0))).alias("loss"),
                F.avg(F.greatest(F.col("d_ab") - (F.col("d_ac") + F.col("d_bc")) / 2 + sym_margin, F.lit(0.0)))
                .alias("sym_loss"),
                F.avg((F.col("d_ab") < F.col("d_ac")).cast("double")).alias("acc"))
    return agg


def run_mirror_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training triplets as given (label 1) and with B, C swapped (label 0)."""
    return trip.mirror(load_triplets(spark, data_dir, "train"))


def run_flip_triplets(spark: SparkSession, data_dir: str, seed: int = 21) -> DataFrame:
    """Half of the training triplets kept (label 1), the other half swapped (label 0)."""
    return trip.flip(load_triplets(spark, data_dir, "train").select("triplet_id", "a", "b", "c"), seed)


def run_expand_augmented(spark: SparkSession, data_dir: str, copies: int = 6) -> DataFrame:
    """Each training triplet once per picture variant, with that variant's vectors."""
    t = trip.expand_variants(load_triplets(spark, data_dir, "train").select("triplet_id", "a", "b", "c"), copies)
    v = load_vectors(spark, data_dir, variant=None)
    return trip.attach_vectors(t, v, MEMBERS, on=["variant"]).select("triplet_id", "variant", "va", "vb", "vc")


def training_items(spark: SparkSession, data_dir: str, seed: int = 16) -> DataFrame:
    items = read_table(spark, data_dir, "item_vectors").select("item_id").distinct()
    return sample_exact(items, "item_id", seed, fraction=0.5)


def run_item_disjoint_split(spark: SparkSession, data_dir: str, item_seed: int = 16, seed: int = 22,
                            out_dir: str | None = None) -> DataFrame:
    """Item-disjoint train/validation/test split of the training triplets, saved once under
    a name holding its seeds and reused afterwards."""
    base = out_dir or job_dir(spark, "item_disjoint_split",
                              inputs_key(spark, f"{data_dir}/item_triplets.parquet", f"{data_dir}/item_vectors.parquet"))
    split = trip.item_disjoint_split(load_triplets(spark, data_dir, "train"), training_items(spark, data_dir, item_seed),
                                     seed)
    return materialize(split, f"{base}/items{item_seed}-seed{seed}")


def run_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item used by a triplet: its first position 3r + slot and its number of uses."""
    ranked = sorted_rank(load_triplets(spark, data_dir).select("triplet_id", "a", "b", "c"), "triplet_id")
    slots = ranked.select("rank", F.posexplode(F.array("a", "b", "c")).alias("slot", "item_id"))
    return slots.groupBy("item_id").agg(F.min(3 * F.col("rank") + F.col("slot")).alias("first_pos"),
                                        F.count(F.lit(1)).alias("n_uses"))


def run_check_dense_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the distinct item ids are exactly 0 .. N-1."""
    ids = read_table(spark, data_dir, "item_vectors").select("item_id").distinct()
    agg = ids.agg(F.count(F.lit(1)).alias("n"), F.min("item_id").alias("min_id"), F.max("item_id").alias("max_id"))
    return agg.select("n", "min_id", "max_id",
                      ((F.col("min_id") == 0) & (F.col("max_id") == F.col("n") - 1)).alias("dense"))


class SparseIdsError(RuntimeError):
    """Raised when item ids are required to be dense and are not."""


def require_dense_ids(check: DataFrame) -> None:
    row = check.first()
    if not row.dense:
        raise SparseIdsError(f"item ids are not 0..N-1: n={row.n}, min={row.min_id}, max={row.max_id}")


def run_standardize_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-position z-scores of the variant-0 vectors (population std; 0 where it is 0)."""
    v = load_vectors(spark, data_dir)
    mean, std = vec.position_stats(v)
    save_json_rows(spark, [{"position": i, "mean": float(m), "std": float(s)} for i, (m, s) in enumerate(zip(mean, std))],
                   out_dir or run_dir(spark, "standardize_vectors", "stats"))
    return v.select("item_id", vec.standardize_expr("vector", mean, std).alias("vector_z"))


def run_l2_normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant-0 vectors scaled to unit length (zero vectors stay zero)."""
    return load_vectors(spark, data_dir).select("item_id", vec.l2_normalize_expr("vector").alias("vector_n"))


def _pca(spark: SparkSession, data_dir: str):
    v = load_vectors(spark, data_dir)
    mean, std = vec.position_stats(v)
    z = v.select("item_id", vec.standardize_expr("vector", mean, std).alias("z")).persist()
    cov, _ = vec.covariance(z, "z", len(mean))
    values, axes = vec.principal_axes(cov)
    return z, values, axes


def run_vector_pca(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Principal axes of the standardized vectors with variance ratios and running totals;
    the axes are saved as a table for later projection."""
    z, values, axes = _pca(spark, data_dir)
    z.unpersist()
    total = float(values.sum()) or 1.0
    ratios = values / total
    rows = [(k + 1, float(ratios[k]), float(ratios[:k + 1].sum()), [float(x) for x in axes[k]])
            for k in range(len(values))]
    out = spark.createDataFrame(rows, "k int, ratio double, cumulative double, loadings array<double>")
    save_attempt(out, out_dir or run_dir(spark, "vector_pca", "axes"))
    return out


def run_pca_project(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Coordinates of each standardized vector on its first k principal axes."""
    z, _, axes = _pca(spark, data_dir)
    return z.select("item_id", vec.project_expr("z", axes[:k]).alias("coords"))


def run_vectors_to_wide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write variant-0 vectors as CSV (item_id, f1..f128, in item_id order), read the file
    back and return it in long form (item_id, position, value)."""
    v = load_vectors(spark, data_dir)
    wide = v.select("item_id", *[F.col("vector")[i].alias(f"f{i + 1}") for i in range(DIM)])
    path = save_attempt(wide.orderBy("item_id"), out_dir or run_dir(spark, "vectors_to_wide"), "csv", header="true")
    schema = "item_id bigint, " + ", ".join(f"f{i + 1} float" for i in range(DIM))
    back = spark.read.csv(path, header=True, schema=schema)
    return back.select("item_id", F.posexplode(F.array(*[f"f{i + 1}" for i in range(DIM)])).alias("p", "value")).select(
        "item_id", (F.col("p") + 1).cast("int").alias("position"), "value")


def triplet_text(triplets: DataFrame) -> DataFrame:
    """The triplets as text lines in triplet_id order: every third line (0, 3, ...) in float
    notation with 18 fraction digits, the others as zero-padded decimals."""
    ranked = sorted_rank(triplets.select("triplet_id", "a", "b", "c"), "triplet_id")
    sci = F.col("rank") % 3 == 0

    def fmt(c: str) -> F.Column:
        return F.when(sci, F.format_string("%.18e", F.col(c).cast("double"))).otherwise(F.format_string("%05d", F.col(c)))

    return ranked.select("rank", F.concat_ws(" ", fmt("a"), fmt("b"), fmt("c")).alias("value"))


def run_read_triplet_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the triplets as space-separated text, then parse the lines back into numbered
    id triplets (line numbers assigned once on read, in file order)."""
    text = triplet_text(load_triplets(spark, data_dir))
    path = save_attempt(text.orderBy("rank").select("value"), out_dir or run_dir(spark, "read_triplet_lines"), "text")
    lines = read_numbered_lines(spark, path)
    parts = F.split(F.trim(F.col("value")), " +")
    return lines.select("line_no", parse_id(parts[0]).alias("a"), parse_id(parts[1]).alias("b"),
                        parse_id(parts[2]).alias("c"))


def vector_problem(dim: int = DIM, variants: int = 6) -> F.Column:
    """Why an embedding row is unusable, or NULL when it is valid."""
    bad_value = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (F.when(F.size("vector") != dim, f"vector does not have {dim} entries")
            .when(bad_value, "missing, NaN or infinite entry")
            .when(~F.col("variant").between(0, variants - 1), "variant out of range"))


def run_ingest_item_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean vector per (item, variant); invalid rows and pairs whose valid rows disagree
    are quarantined with a reason. Both tables are saved once per input folder."""
    rows = read_table(spark, data_dir, "item_vectors").distinct().withColumn("reason", vector_problem())
    valid = rows.where(F.col("reason").isNull()).drop("reason")
    pairs = valid.groupBy("item_id", "variant").agg(F.min("vector").alias("lo"), F.max("vector").alias("hi"))
    clean = pairs.where(F.col("lo") == F.col("hi")).select("item_id", "variant", F.col("lo").alias("vector"))
    conflicts = (valid.join(pairs.where(F.col("lo") != F.col("hi")).select("item_id", "variant"), ["item_id", "variant"])
                 .withColumn("reason", F.lit("different vectors for one item and variant")))
    base = out_dir or job_dir(spark, "ingest_item_vectors",
                              inputs_key(spark, f"{data_dir}/item_vectors.parquet"))
    materialize(rows.where(F.col("reason").isNotNull()).unionByName(conflicts), f"{base}/quarantine")
    return materialize(clean, f"{base}/clean")


def labelled_triplets(spark: SparkSession, data_dir: str, seed: int = 23, flip_seed: int = 21) -> tuple[DataFrame, DataFrame]:
    """Training triplets for a classifier, and the standardized vectors of all items.

    Triplets with all vectors are split 80/10/10 (``part``), and half of them are swapped, with label 0. ``x``
    holds the vectors of A, B and C one after the other.
    """
    from spark_tabular.operators.splits import three_way_split

    v = load_vectors(spark, data_dir)
    z = v.select("item_id", vec.standardize_expr("vector", *vec.position_stats(v)).alias("vector"))
    train = trip.attach_vectors(load_triplets(spark, data_dir, "train").select("triplet_id", "a", "b", "c"), z, MEMBERS)
    train = train.where("va is not null and vb is not null and vc is not null").select("triplet_id", "a", "b", "c")
    parts = three_way_split(train, "triplet_id", seed).select("triplet_id", "part")
    labelled = trip.attach_vectors(trip.flip(train, flip_seed).join(parts, "triplet_id"), z, MEMBERS)
    labelled = labelled.select("triplet_id", "part", "label", F.concat("va", "vb", "vc").alias("x"))
    # Saved once, since every training round reads the rows.
    return spark.read.parquet(save_attempt(labelled, run_dir(spark, "labelled_triplets"))), z


def run_triplet_classifier(spark: SparkSession, data_dir: str, seed: int = 23, flip_seed: int = 21,
                           rounds: int = 20, out_dir: str | None = None) -> DataFrame:
    """A network on standardized [A, B, C] vectors predicting whether A is closer to B.

    Training triplets with all vectors are split 80/10/10; half of each part is swapped
    (label 0). The cut is chosen on validation by accuracy; validation and test accuracy and
    the cut are reported; one 0/1 per test-cohort triplet is written in triplet_id order.
    """
    from spark_tabular.operators import networks as nn
    from spark_tabular.operators.metrics import threshold_sweep

    feats, z = labelled_triplets(spark, data_dir, seed, flip_seed)
    feats = feats.persist()
    spec = nn.NetSpec(sizes=[3 * DIM, 128, 1], output="sigmoid", lr=0.003, epochs=3, rounds=rounds, seed=seed)
    params = nn.train(feats.where(F.col("part") == "train"), "x", "label", spec, key="triplet_id",
                      evaluate={"validation": feats.where(F.col("part") == "validation")})
    scored = nn.predict_column(feats.where(F.col("part") != "train"), "x", params, spec, "triplet_id").join(
        feats.select("triplet_id", "part", F.col("label").cast("double").alias("y")), "triplet_id")
    cuts = [i / 100 for i in range(100)]
    sweep = threshold_sweep(scored.where(F.col("part") == "validation"), "y", "score", cuts, metric="accuracy")
    best = sweep.where("best").first()
    test_acc = scored.where(F.col("part") == "test").agg(
        F.avg(((F.col("score") >= best.cut).cast("double") == F.col("y")).cast("double")).alias("a")).first().a
    # The test part in its original orientation: every triplet should be predicted 1.
    tested = load_triplets(spark, data_dir, "train").join(feats.where(F.col("part") == "test").select("triplet_id"), "triplet_id")
    original = trip.attach_vectors(tested.select("triplet_id", "a", "b", "c"), z, MEMBERS)
    unflipped = nn.predict_column(original.select("triplet_id", F.concat("va", "vb", "vc").alias("x")), "x", params,
                                  spec, "triplet_id").agg(
        F.avg((F.col("score") >= best.cut).cast("double")).alias("a")).first().a
    report = {"cut": best.cut, "validation_accuracy": best.accuracy, "test_accuracy": test_acc,
              "unflipped_test_accuracy": unflipped}
    log.info("triplet classifier: %s", report)
    target = out_dir or run_dir(spark, "triplet_classifier")
    save_json_rows(spark, [report], target + "/report")
    test = trip.attach_vectors(load_triplets(spark, data_dir, "test").select("triplet_id", "a", "b", "c"), z, MEMBERS)
    ok = test.where(F.col("va").isNotNull() & F.col("vb").isNotNull() & F.col("vc").isNotNull())
    preds = nn.predict_column(ok.select("triplet_id", F.concat("va", "vb", "vc").alias("x")), "x", params,
                              spec, "triplet_id")
    out = test.select("triplet_id").join(preds, "triplet_id", "left").select(
        "triplet_id", (F.col("score") >= best.cut).cast("int").alias("pred"))
    out = spark.read.parquet(save_attempt(out, target + "/table"))
    write_lines(out, "pred", ["triplet_id"], target + "/predictions")
    return out


def run_triplet_metric_embedding(spark: SparkSession, data_dir: str, rounds: int = 8,
                                 out_dir: str | None = None) -> DataFrame:
    """A shared 128 x 128 projection learned with the triplet margin loss on the item-disjoint
    training part; test-cohort triplets are predicted by projected distance. Loss and distance
    accuracy per round on train and validation are saved."""
    from spark_tabular.operators import triplet_embedding as te

    v = load_vectors(spark, data_dir)
    target = out_dir or run_dir(spark, "triplet_metric_embedding")
    split = run_item_disjoint_split(spark, data_dir, out_dir=target + "/split")
    train = load_triplets(spark, data_dir, "train").select("triplet_id", "a", "b", "c").join(split, "triplet_id")
    withv = trip.attach_vectors(train, v, MEMBERS).where(
        F.col("va").isNotNull() & F.col("vb").isNotNull() & F.col("vc").isNotNull()).persist()
    w, history = te.train_projection(withv.where(F.col("part") == "train"), DIM, rounds=rounds,
                                     validation=withv.where(F.col("part") == "validation"))
    save_json_rows(spark, [{"round": r, "split": s, "metric": m, "value": x} for r, s, m, x in history],
                   target + "/history")
    projected = te.project(v, w)
    test = load_triplets(spark, data_dir, "test").select("triplet_id", "a", "b", "c")
    d = trip.distances(trip.attach_vectors(test, projected, MEMBERS))
    return d.select("triplet_id", trip.closer_to_b(F.col("d_ab"), F.col("d_ac")).alias("pred"))
