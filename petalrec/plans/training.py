"""Training jobs: negative sampling, ALS and BPR factor training, snapshots and the
scheduled train-evaluate-promote job.

Each job takes ``(spark, data_dir)``. Iterative jobs keep their per-step factors in
a state folder under the shared checkpoint folder, keyed by the input's digest
and the parameters, so a rerun after a lost driver resumes from the last step.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalrec.operators import catalog as cat
from petalrec.operators import cleaning, prep, sampling
from petalrec.operators import evaluation as ev
from petalrec.operators import recommend as rc
from petalrec.operators import training as tr
from petalrec.plans import catalog as pc
from petalrec.plans import reviews as rv
from petalrec.session import materialize, path_exists, state_dir, work_dir
from petalrec.sources.tables import read_table

ALS_PARAMS = {"rank": 64, "reg": 0.1, "alpha": 5.0, "iters": 15, "seed": 42}
BPR_PARAMS = {"rank": 64, "lr": 0.05, "lr_decay": 0.9, "decay_every": 10, "reg": 1e-4,
              "epochs": 50, "patience": 5, "init_std": 0.01, "seed": 42}


def digest_of(df: DataFrame, cols: list[str]) -> str:
    return cleaning.fingerprint(df, cols).first()["digest"]


class TrainingInputs:
    """Prepared rows, positives, hard negatives, candidate items and their pools."""

    def __init__(self, spark: SparkSession, data_dir: str, validation: bool = False):
        self.spark, self.data_dir = spark, data_dir
        # Parsing the raw export is the costliest scan; it is done once and reused.
        clean = materialize(rv.clean_reviews(spark, data_dir))
        self.digest = cleaning.fingerprint(clean, ["user_id", "product_id", "rating", "cmt_date"]).first()["digest"]
        labelled = materialize(rv.label_reviews(clean))
        self.rows = materialize(rv.prepare_from_labelled(labelled, validation=validation))
        self.train = self.rows.filter(F.col("split") == "train")
        # Negative sampling works on the leave-one-out split of every deduplicated review
        # (before segmentation and item filtering), so "a user's positives" means all of
        # their training positives, not only those that survive the filters.
        self.split = materialize(prep.leave_one_out(labelled))
        self.split_train = self.split.filter(F.col("split") == "train")
        self.positives = materialize(prep.positive_pairs(self.split_train).select(
            "user_id", "product_id", "confidence_score"))
        catalog = read_table(spark, data_dir, "catalog_products").select("product_id", "type")
        train_items = self.split_train.select("product_id").distinct()
        # Candidate negatives: the catalogue and every product with training rows.
        self.items = materialize(catalog.join(train_items, "product_id", "full"))
        # Everything a model may learn from, so that stored state never serves changed inputs.
        learned = [(self.rows, ["user_id", "product_id", "confidence_score", "is_positive", "split"]),
                   (self.split, ["user_id", "product_id", "rating", "confidence_score", "comment_quality",
                                 "is_positive", "split"]),
                   (self.items, ["product_id", "type"])]
        self.sources = [digest_of(df, cols) for df, cols in learned]

    def hard(self) -> DataFrame:
        return materialize(prep.hard_negatives(self.split))

    def popularity(self) -> DataFrame:
        return prep.item_popularity(self.split_train, read_table(self.spark, self.data_dir, "catalog_products"))

    def neighbours(self, n: int = 50) -> DataFrame:
        units = pc.unit_vectors(self.spark, self.data_dir).select("product_id", F.col("unit").alias("features"))
        return materialize(rc.similar_items(units, n, "features"))

    def sentiment(self) -> DataFrame:
        return self.split_train.groupBy("product_id").agg(F.avg("comment_quality").alias("sentiment"))

    def matrix(self) -> DataFrame:
        return prep.interaction_matrix(self.train, "confidence").select("user_id", "product_id", "value")

    def truth(self, split: str) -> DataFrame:
        return self.rows.filter((F.col("split") == split) & (F.col("is_positive") == 1)).select(
            "user_id", "product_id")

    def seen(self) -> DataFrame:
        return self.train.select("user_id", "product_id")

    def state(self, job: str, params: dict, *more: str) -> str:
        """The state folder of a job on these inputs; ``more`` are digests of further inputs."""
        key = hashlib.sha256(json.dumps({"data": [*self.sources, *more], **params}, sort_keys=True).encode()
                             ).hexdigest()[:16]
        return state_dir(self.spark, f"{job}/{key}")


# ---------------------------------------------------------------------------
# Negative sampling

def sample_triplets(spark: SparkSession, data_dir: str, epoch: int = 0, seed: int = 42) -> DataFrame:
    t = TrainingInputs(spark, data_dir)
    return sampling.sample_triplets(t.positives, t.hard(), t.items, 5, 0.3, seed, epoch)


def contextual_negatives(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    t = TrainingInputs(spark, data_dir)
    return sampling.contextual_negatives(t.positives, t.neighbours(50), t.items, seed).select(
        "user_id", "pos_id", "neg_id", "source")


def contrast_negatives(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    t = TrainingInputs(spark, data_dir)
    return sampling.contrast_negatives(t.positives, t.sentiment(), t.items, seed).select(
        "user_id", "pos_id", "neg_id", "neg_pool")


def popular_negatives(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    t = TrainingInputs(spark, data_dir)
    return sampling.popular_negatives(t.positives, t.popularity(), t.items, 100, seed).select(
        "user_id", "pos_id", "neg_id")


def mixed_triplets(spark: SparkSession, data_dir: str, epoch: int = 0, seed: int = 42) -> DataFrame:
    t = TrainingInputs(spark, data_dir)
    return sampling.mixed_triplets(t.positives, t.hard(), t.neighbours(50), t.sentiment(), t.popularity(),
                                   t.items, epoch, 5, seed)


# ---------------------------------------------------------------------------
# ALS

def _finished(spark: SparkSession, state: str) -> DataFrame | None:
    if path_exists(spark, f"{state}/factors/_SUCCESS"):
        return spark.read.parquet(f"{state}/factors")
    return None


def _finish(factors: DataFrame, state: str, manifest: dict) -> DataFrame:
    """Write the factor table, its score range and parameters; return the written table."""
    spark = factors.sparkSession
    factors.write.mode("overwrite").parquet(f"{state}/factors")
    stored = spark.read.parquet(f"{state}/factors")
    sr = tr.score_range(stored).first().asDict()
    manifest = {**manifest, "score_range": sr, "written_at": datetime.now(timezone.utc).isoformat()}
    (spark.createDataFrame([(json.dumps(manifest, sort_keys=True, default=str),)], "manifest string")
     .coalesce(1).write.mode("overwrite").text(f"{state}/manifest"))
    return stored


def als_factors(t: TrainingInputs, params: dict | None = None) -> DataFrame:
    """MLlib implicit ALS on the confidence matrix; (side, id, features).

    MLlib checkpoints its factor blocks every few iterations; the finished table is
    written to the job's state folder, and a rerun on the same input returns it.
    """
    p = {**ALS_PARAMS, **(params or {})}
    state = t.state("train_als", p)
    done = _finished(t.spark, state)
    if done is not None:
        return done
    users, items = tr.fit_als(materialize(t.matrix()), p["rank"], p["reg"], p["alpha"], p["iters"], p["seed"])
    return _finish(tr.as_factor_table(users, items), state, {"model_type": "als", **p, "data_digest": t.digest})


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_factors(TrainingInputs(spark, data_dir)).select("side", "id", "features")


def text_initial_items(t: TrainingInputs, ids: DataFrame, rank: int, mode: str, seed: int) -> DataFrame:
    """Item factors from text vectors projected on their top singular directions.

    Dimensions beyond the vectors' own come from small random draws, as do items
    without a vector and, in mode 'cold', items that are not cold.
    """
    vec = pc.vectors(t.spark, t.data_dir)
    proj = cat.project_vectors(vec, dim=rank, method="svd")
    rnd = tr.random_factors(ids, rank, seed).withColumnRenamed("features", "__rnd")
    x = rnd.join(proj.select(F.col("product_id").alias("id"), "coords"), "id", "left")
    if mode == "cold":
        cold = t.popularity().filter("is_cold").select(F.col("product_id").alias("id"), F.lit(True).alias("__cold"))
        x = x.join(cold, "id", "left").withColumn(
            "coords", F.when(F.col("__cold"), F.col("coords")))
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    padded = F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda i: F.when(
        i < F.size("coords"), F.element_at("coords", i + 1).cast("float")).otherwise(F.element_at("__rnd", i + 1)))
    return x.select("id", F.when(F.col("coords").isNull(), F.col("__rnd")).otherwise(padded).alias("features"),
                    F.when(F.col("coords").isNull(), "random").otherwise("text").alias("init"))


def train_als_text_init(spark: SparkSession, data_dir: str, mode: str = "all") -> DataFrame:
    """ALS sweeps started from text-derived item factors; (side, id, features, init)."""
    t = TrainingInputs(spark, data_dir)
    p = {**ALS_PARAMS, "mode": mode}
    ratings = materialize(t.matrix())
    iids = ratings.select(F.col("product_id").alias("id")).distinct()
    uids = ratings.select(F.col("user_id").alias("id")).distinct()
    items0 = materialize(text_initial_items(t, iids, p["rank"], mode, p["seed"]))
    users0 = tr.random_factors(uids, p["rank"], p["seed"])
    users, items = tr.als_sweep(ratings, users0, items0.select("id", "features"), p["rank"], p["reg"],
                                p["alpha"], p["iters"],
                                state=t.state("train_als_text_init", p, digest_of(items0, ["id", "features"])))
    init = items0.select("id", "init")
    return (users.select(F.lit("user").alias("side"), "id", "features", F.lit(None).cast("string").alias("init"))
            .unionByName(items.join(init, "id", "left").select(F.lit("item").alias("side"), "id", "features",
                                                                 "init")))


def previous_model(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """One model of the factor table: the given id, else the greatest id."""
    f = read_table(spark, data_dir, "model_factors")
    if model_id is None:
        model_id = f.agg(F.max("model_id")).first()[0]
    return f.filter(F.col("model_id") == model_id)


def warm_start(t: TrainingInputs, previous: DataFrame, iters: int = 5, reg: float = 0.1,
               alpha: float = 5.0) -> tuple[DataFrame, float, float]:
    """Factors after ``iters`` ALS sweeps from the previous model; also the loss before and after."""
    ratings = materialize(t.matrix())
    users0, items0, rank = tr.warm_start_factors(ratings, previous)
    users0, items0 = materialize(users0), materialize(items0)
    before = tr.implicit_loss(ratings, users0, items0, rank, reg, alpha)
    users, items = tr.als_sweep(ratings, users0, items0, rank, reg, alpha, iters,
                                state=t.state("warm_start", {"iters": iters, "rank": rank, "reg": reg, "alpha": alpha},
                                              digest_of(users0, ["id", "features"]),
                                              digest_of(items0, ["id", "features"])))
    after = tr.implicit_loss(ratings, users, items, rank, reg, alpha)
    return tr.as_factor_table(users, items), before, after


def warm_start_training(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TrainingInputs(spark, data_dir)
    factors, _before, _after = warm_start(t, previous_model(spark, data_dir))
    return factors


# ---------------------------------------------------------------------------
# BPR

def _val_recall(users: DataFrame, items: DataFrame, seen: DataFrame, truth: DataFrame, k: int = 10) -> float:
    users = users.join(truth.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
    lists = rc.top_k(users.withColumnRenamed("id", "user_id"), items.withColumnRenamed("id", "product_id"),
                     seen, k)
    per_user = ev.evaluate(lists, truth, (k,))
    v = per_user.agg(F.avg("recall")).first()[0]
    return float(v or 0.0)


def bpr_weights(t: TrainingInputs) -> DataFrame:
    """Weights of the positives that BPR may learn from: those of the prepared train rows.

    The wider set of positives only keeps a user's products from being drawn as negatives.
    """
    learned = t.train.select("user_id", "product_id").distinct()
    return t.positives.join(learned, ["user_id", "product_id"], "left_semi").select(
        "user_id", F.col("product_id").alias("pos_id"), tr.bpr_weight(F.col("confidence_score")).alias("w"))


def bpr_factors(t: TrainingInputs, params: dict | None = None, log: list | None = None) -> DataFrame:
    """BPR with per-epoch triplets, step decay and early stopping on validation recall@10.

    Each epoch's factors and its validation recall are written to the state folder,
    so a rerun resumes after the last finished epoch. Returns (side, id, features,
    best_epoch) for users and products of the train rows. ``log`` receives one dict
    per epoch (epoch, loss, validation_recall).
    """
    p = {**BPR_PARAMS, **(params or {})}
    spark = t.spark
    state = t.state("train_bpr", p)
    done = _finished(spark, state)
    if done is not None:
        if log is not None and path_exists(spark, f"{state}/epochs"):
            log.extend(r.asDict() for r in spark.read.parquet(f"{state}/epochs").orderBy("epoch").collect())
        return done
    hard = t.hard()
    weights = materialize(bpr_weights(t))
    seen, val = t.seen(), t.truth("val")
    uids = t.train.select(F.col("user_id").alias("id")).distinct()
    iids = t.items.select(F.col("product_id").alias("id")).distinct()
    history: list[dict] = []
    start = 0
    if path_exists(spark, f"{state}/epochs"):
        history = [r.asDict() for r in spark.read.parquet(f"{state}/epochs").orderBy("epoch").collect()]
    if history:
        last = history[-1]["epoch"]
        users = spark.read.parquet(f"{state}/epoch={last}/users")
        items = spark.read.parquet(f"{state}/epoch={last}/items")
        start = last + 1
    else:
        users = materialize(tr.random_factors(uids, p["rank"], p["seed"], p["init_std"]))
        items = materialize(tr.random_factors(iids, p["rank"], p["seed"] + 1, p["init_std"]))
    n_pos = t.positives.count()
    pools = tuple(materialize(x) for x in sampling.triplet_pools(hard, t.items))
    # Set by the data alone, so a larger cluster trains the same model.
    blocks = max(1, math.ceil(5 * n_pos / 500_000))

    def best_of(h):
        return max(h, key=lambda r: (r["validation_recall"], -r["epoch"])) if h else None

    for epoch in range(start, p["epochs"]):
        best = best_of(history)
        if best is not None and epoch - best["epoch"] > p["patience"]:
            break
        lr = p["lr"] * p["lr_decay"] ** (epoch // p["decay_every"])
        trip = sampling.sample_triplets(t.positives, hard, t.items, 5, 0.3, p["seed"], epoch, pools=pools)
        trip = trip.join(weights, ["user_id", "pos_id"])
        users, items, loss = tr.bpr_epoch(trip, users, items, lr, p["reg"], blocks)
        # The written factors are the epoch's checkpoint: later steps read them back.
        users.write.mode("overwrite").parquet(f"{state}/epoch={epoch}/users")
        items.write.mode("overwrite").parquet(f"{state}/epoch={epoch}/items")
        users = spark.read.parquet(f"{state}/epoch={epoch}/users")
        items = spark.read.parquet(f"{state}/epoch={epoch}/items")
        recall = _val_recall(users, items, seen, val)
        history.append({"epoch": epoch, "loss": loss, "validation_recall": recall})
        spark.createDataFrame(history, "epoch int, loss double, validation_recall double").coalesce(1).write.mode(
            "overwrite").parquet(f"{state}/epochs")
    best = best_of(history)
    bu = spark.read.parquet(f"{state}/epoch={best['epoch']}/users")
    bi = spark.read.parquet(f"{state}/epoch={best['epoch']}/items").join(
        t.train.select(F.col("product_id").alias("id")).distinct(), "id", "left_semi")
    factors = tr.as_factor_table(bu, bi).withColumn("best_epoch", F.lit(int(best["epoch"])))
    if log is not None:
        log.extend(history)
    return _finish(factors, state, {"model_type": "bpr", **p, "best_epoch": best["epoch"],
                                    "data_digest": t.digest})


def train_bpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpr_factors(TrainingInputs(spark, data_dir, validation=True)).select(
        "side", "id", "features", "best_epoch")


# ---------------------------------------------------------------------------
# Scores, snapshots, scheduled training

def score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.score_range(previous_model(spark, data_dir))


def export_snapshots(spark: SparkSession, factors: DataFrame, digest: str, out_dir: str) -> DataFrame:
    """Write each model's factors and manifest, reload them and check the round trip."""
    cols = ["id", "side", "model_id", "features"]
    rows = []
    for (model_id,) in factors.select("model_id").distinct().orderBy("model_id").collect():
        m = factors.filter(F.col("model_id") == model_id).select(*cols)
        sizes = m.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.min(F.size("features")).alias("lo"),
                                      F.max(F.size("features")).alias("hi")).collect()
        by_side = {r["side"]: r for r in sizes}
        lo, hi = min(r["lo"] for r in sizes), max(r["hi"] for r in sizes)
        if lo != hi:
            raise ValueError(f"model {model_id} has feature lengths {lo}..{hi}")
        sr = tr.score_range(m).first()
        manifest = {"model_id": model_id, "users": int(by_side["user"]["n"]) if "user" in by_side else 0,
                    "items": int(by_side["item"]["n"]) if "item" in by_side else 0, "rank": int(lo),
                    "score_min": sr["min"], "score_max": sr["max"], "data_digest": digest}
        path = f"{out_dir}/{model_id}"
        tr.save_snapshot(m, path, manifest)
        back, loaded = tr.load_snapshot(spark, path)
        diff = m.exceptAll(back.select(*cols)).count() + back.select(*cols).exceptAll(m).count()
        if diff or loaded != manifest:
            raise ValueError(f"snapshot of {model_id} does not round-trip ({diff} rows differ)")
        rows.append(manifest)
    schema = ("model_id string, users bigint, items bigint, rank int, score_min double, score_max double, "
              "data_digest string")
    return spark.createDataFrame([tuple(r[c] for c in ["model_id", "users", "items", "rank", "score_min",
                                                       "score_max", "data_digest"]) for r in rows], schema)


def export_model_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    digest = rv.review_fingerprint(spark, data_dir).first()["digest"]
    return export_snapshots(spark, read_table(spark, data_dir, "model_factors"), digest,
                            out_dir or work_dir(spark, "snapshots"))


def evaluate_factors(t: TrainingInputs, factors: DataFrame, k: int = 10) -> dict:
    """recall@k and NDCG@k averaged over test users, and catalogue coverage of the k-lists."""
    users, items = rc.factor_sides(factors)
    lists = materialize(rc.top_k(users, items, t.seen(), k))
    per_user = ev.evaluate(lists, t.truth("test"), (k,))
    m = per_user.agg(F.avg("recall").alias("r"), F.avg("ndcg").alias("n")).first()
    catalog_ids = read_table(t.spark, t.data_dir, "catalog_products").select("product_id")
    cov = ev.coverage(lists, catalog_ids, (k,)).first()["coverage"]
    return {"recall_at_10": float(m["r"] or 0.0), "ndcg_at_10": float(m["n"] or 0.0),
            "coverage": float(cov or 0.0)}


def scheduled_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train ALS and BPR, evaluate both on the test split, select and maybe promote.

    Writes, under ``out_dir``: a training-run row and per-iteration rows per
    candidate, each candidate's factors with a manifest, and a registry row for the
    promoted model.
    """
    out = out_dir or work_dir(spark, "scheduled_training")
    t = TrainingInputs(spark, data_dir, validation=True)
    runs, iterations, results = [], [], []
    for model_type in ("als", "bpr"):
        run_id = f"run_{model_type}_{uuid.uuid4().hex[:8]}"
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        log: list[dict] = []
        if model_type == "als":
            factors = als_factors(t)
            params = ALS_PARAMS
        else:
            factors = bpr_factors(t, log=log)
            params = BPR_PARAMS
        factors = factors.select("side", "id", "features")
        metrics = evaluate_factors(t, factors)
        done = datetime.now(timezone.utc).replace(tzinfo=None)
        model = factors.withColumn("model_id", F.lit(run_id))
        export_snapshots(spark, model, t.digest, f"{out}/models")
        runs.append((run_id, model_type, started, done, "completed", json.dumps(params, sort_keys=True),
                     metrics["recall_at_10"], metrics["ndcg_at_10"], metrics["coverage"],
                     (done - started).total_seconds()))
        for r in log:
            iterations.append((run_id, int(r["epoch"]), done, float(r["loss"]), float(r["validation_recall"]),
                               None, None))
        results.append({"model_type": model_type, "run_id": run_id, **metrics})
    run_schema = ("run_id string, model_type string, started_at timestamp, completed_at timestamp, "
                  "status string, hyperparameters string, recall_at_10 double, ndcg_at_10 double, "
                  "coverage double, training_time_seconds double")
    spark.createDataFrame(runs, run_schema).write.mode("append").parquet(f"{out}/training_runs")
    iter_schema = ("run_id string, iteration int, timestamp timestamp, loss double, validation_recall double, "
                   "validation_ndcg double, wall_time_seconds double")
    spark.createDataFrame(iterations, iter_schema).write.mode("append").parquet(f"{out}/run_iterations")
    incumbent = (read_table(spark, data_dir, "training_runs").filter(F.col("status") == "completed")
                 .agg(F.max("recall_at_10")).first()[0])
    best = sorted(results, key=lambda r: (-r["recall_at_10"], r["model_type"]))[0]
    rows = []
    for r in results:
        selected = r is best
        promoted = selected and (incumbent is None or r["recall_at_10"] > incumbent)
        rows.append((r["model_type"], r["recall_at_10"], r["ndcg_at_10"], r["coverage"], selected, promoted))
        if promoted:
            (spark.createDataFrame([(r["run_id"], r["model_type"], f"{out}/models/{r['run_id']}",
                                     datetime.now(timezone.utc).replace(tzinfo=None))],
                                   "run_id string, model_type string, path string, promoted_at timestamp")
             .write.mode("append").parquet(f"{out}/registry"))
    return spark.createDataFrame(rows, "model_type string, recall_at_10 double, ndcg_at_10 double, "
                                       "coverage double, selected boolean, promoted boolean")
