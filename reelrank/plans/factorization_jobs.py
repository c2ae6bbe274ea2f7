"""Factorization jobs: the seeded starting model, training, evaluation and exports.

Training jobs write their per-epoch models under a fresh folder below the
session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import rating_row_valid
from reelrank.operators import factorization as mf
from reelrank.operators.popularity import leave_last_out_split
from reelrank.operators.ratings import user_title_cells
from reelrank.plans.shape import shape
from reelrank.session import ensure_checkpoint_dir, new_work_dir, written
from reelrank.sources import tables as T
from reelrank.sources.csv_files import column_positions, header_line, write_lines, write_wide_matrix

# Epochs of the training jobs.
TRAIN_EPOCHS = 6

FACTORS = "side string, key bigint, bias double, factors array<double>, mu double"


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return mf.training_cells(T.ratings(spark, folder), T.movies(spark, folder))


def _factor_rows(model: mf.MFModel) -> DataFrame:
    return shape(model.factors.withColumn("mu", F.lit(model.mu)), FACTORS)


def mf_initial_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded starting model (seed 42, rank 3): factors, zero biases and mu."""
    return _factor_rows(mf.initial_model(_cells(spark, folder)))


def mf_initial_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the seeded starting model on its training cells."""
    cells = _cells(spark, folder)
    return shape(mf.predict_cells(mf.initial_model(cells), cells),
                 "user_id bigint, movie_id bigint, rating double, prediction double, error double")


def mf_initial_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """One regularised SGD step per training cell from the seeded starting model."""
    cells = _cells(spark, folder)
    return shape(mf.sgd_gradients(mf.initial_model(cells), cells),
                 "user_id bigint, movie_id bigint, error double, dp array<double>, dq array<double>, "
                 "new_b_user double, new_b_item double, new_p array<double>, new_q array<double>")


def mf_initial_fit_error(spark: SparkSession, folder: str) -> DataFrame:
    """Fit of the seeded starting model: n, sse, cost and rmse."""
    cells = _cells(spark, folder)
    return shape(mf.fit_error(mf.initial_model(cells), cells),
                 "n bigint, sse double, cost double, rmse double")


def mf_initial_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-by-movie prediction of the seeded starting model, flagged above 3.5."""
    cells = _cells(spark, folder)
    return shape(mf.complete_matrix(mf.initial_model(cells), cells),
                 "user_id bigint, movie_id bigint, observed double, dot double, "
                 "prediction double, recommend int")


def mf_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of stratified SGD from the seeded start; the updated factors and biases."""
    ensure_checkpoint_dir(spark)
    cells = written(_cells(spark, folder), "mf-ratings")
    model = mf.sgd_epoch(mf.initial_model(cells), cells, blocks=mf.block_count(cells.count()))
    return _factor_rows(model)


def mf_training_history(spark: SparkSession, folder: str, epochs: int = TRAIN_EPOCHS) -> DataFrame:
    """Cost and RMSE on the training cells after each epoch."""
    ensure_checkpoint_dir(spark)
    _, history = mf.train(_cells(spark, folder), epochs=epochs)
    return mf.history_frame(spark, history)


def holdout_rmse(ratings: DataFrame, movies: DataFrame, epochs: int = TRAIN_EPOCHS,
                 blocks: int | None = None) -> DataFrame:
    """Train on each user's earlier ratings; RMSE on their latest against a global-mean baseline.

    Test cells whose user or movie the model never saw fall back to mu plus
    whatever bias is known.
    """
    split = leave_last_out_split(ratings).join(movies.select("movie_id"), "movie_id", "left_semi")
    train_cells = split.filter(F.col("split") == "train").select("user_id", "movie_id", "rating")
    test = split.filter(F.col("split") == "test").select("user_id", "movie_id", "rating")
    model, history = mf.train(train_cells, epochs=epochs, blocks=blocks)
    pred = mf.predict(model, test).select(
        "rating", (F.lit(model.mu) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_item", F.lit(0.0))
                   + F.coalesce("dot", F.lit(0.0))).alias("prediction"))
    err = F.col("rating") - F.col("prediction")
    base = F.col("rating") - F.lit(model.mu)
    return pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse")).select(
        "n_test", "rmse", "baseline_rmse",
        F.lit(float(history[-1][4]) if history else None).alias("train_rmse"),
        F.lit(epochs).alias("epochs"))


def mf_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of the factorization versus predicting the global mean."""
    ensure_checkpoint_dir(spark)
    df = holdout_rmse(T.ratings(spark, folder), T.movies(spark, folder))
    return shape(df, "n_test bigint, rmse double, baseline_rmse double, train_rmse double, epochs int")


def holdout_by_time(ratings: DataFrame, movies: DataFrame, cutoff: str, epochs: int = TRAIN_EPOCHS) -> DataFrame:
    """Train on ratings before ``cutoff``; errors on all later ones, by whether the model knows user and movie."""
    valid = ratings.where(rating_row_valid()).join(movies.select("movie_id"), "movie_id", "left_semi")
    later = F.col("rated_at") >= F.lit(cutoff).cast("timestamp_ntz")
    cells = lambda rows: rows.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))
    model, _ = mf.train(cells(valid.where(~later)), epochs=epochs)
    known = F.col("b_user").isNotNull() & F.col("b_item").isNotNull()
    parts = [F.coalesce(F.col(x), F.lit(0.0)) for x in ("b_user", "b_item", "dot")]
    scored = mf.predict(model, cells(valid.where(later))).select(
        F.explode(F.array(F.lit("all"), F.when(known, "known").otherwise("new"))).alias("part"),
        (F.col("rating") - model.mu).alias("base"), (F.col("rating") - model.mu - sum(parts)).alias("error"))
    found = scored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("base") ** 2)).alias("baseline_rmse"),
                                       F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))
    every = ratings.sparkSession.createDataFrame([("all",), ("known",), ("new",)], "part string")
    return every.join(found, "part", "left").fillna(0, ["n"])


def mf_holdout_by_time(spark: SparkSession, folder: str, cutoff: str = "2014-01-01 00:00:00") -> DataFrame:
    """Error on ratings from ``cutoff`` on of a factorization trained on those before, against their mean."""
    ensure_checkpoint_dir(spark)
    df = holdout_by_time(T.ratings(spark, folder), T.movies(spark, folder), cutoff)
    return shape(df, "part string, n bigint, baseline_rmse double, rmse double")


# Ranks and regularisations to choose from.
SETTINGS = [(3, 0.01), (3, 0.1), (10, 0.01), (10, 0.1)]


def choose_settings(ratings: DataFrame, movies: DataFrame, model_dir: str, settings: list[tuple[int, float]] = SETTINGS,
                    epochs: int = TRAIN_EPOCHS) -> DataFrame:
    """Errors of each ``(k, reg)`` on every user's latest rating; one row each, the best marked ``chosen``.

    The final model, trained with the chosen setting on all current ratings of
    catalog movies, is saved under ``model_dir`` (see :func:`factorization.load_latest`).
    Ties go to the smaller k, then to the larger reg.
    """
    split = written(leave_last_out_split(ratings.join(movies.select("movie_id"), "movie_id", "left_semi")), "mf-split")
    factors, mu = mf.train_settings(split.where("split = 'train'"), settings, epochs)
    errors = {row.setting: row for row in mf.setting_errors(factors, mu, split.where("split = 'test'")).collect()}
    # One row for each setting, whatever the size of the data.
    rows = [(k, reg, errors[i].n_test, errors[i].baseline_rmse, errors[i].rmse) if i in errors else (k, reg, 0, None, None)
            for i, (k, reg) in enumerate(settings)]
    best = min(rows, key=lambda row: (row[4] or 0.0, row[0], -row[1]))
    mf.train(split, epochs=epochs, k=best[0], reg=best[1], model_dir=model_dir)
    return ratings.sparkSession.createDataFrame([(*row, row is best) for row in rows],
                                                "k int, reg double, n_test bigint, baseline_rmse double, rmse double, chosen boolean")


def mf_choose_settings(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Choose rank and regularisation by held-out error, then train and save the final model."""
    ensure_checkpoint_dir(spark)
    return choose_settings(T.ratings(spark, folder), T.movies(spark, folder), model_dir or new_work_dir(spark, "mf-chosen"))


def mf_user_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per user, the ten unrated catalog movies with the highest predicted rating."""
    ensure_checkpoint_dir(spark)
    ratings = T.ratings(spark, folder)
    model, _ = mf.train(mf.training_cells(ratings, T.movies(spark, folder)),
                        epochs=TRAIN_EPOCHS)
    rated = ratings.select("user_id", "movie_id").distinct()
    return shape(mf.user_top_k(model, rated, k),
                 "user_id bigint, rank int, movie_id bigint, prediction double")


def resume_training(cells: DataFrame, model_dir: str, epochs: int = TRAIN_EPOCHS,
                    blocks: int | None = None) -> mf.MFModel:
    """Train to ``epochs`` epochs, continuing from the last epoch saved under ``model_dir``."""
    model, _ = mf.train(cells, epochs=epochs, blocks=blocks, model_dir=model_dir)
    return model


def mf_resume_training(spark: SparkSession, folder: str) -> DataFrame:
    """Stop after one epoch, then resume to the full run from the saved epoch.

    The returned factors are those of the resumed run; resuming reaches the
    same model as an uninterrupted run because every epoch is repeatable from
    the saved model.
    """
    ensure_checkpoint_dir(spark)
    cells = _cells(spark, folder)
    model_dir = new_work_dir(spark, "mf-model")
    resume_training(cells, model_dir, epochs=1)
    model = resume_training(cells, model_dir, epochs=TRAIN_EPOCHS)
    return _factor_rows(model)


def mf_train_recommend(spark: SparkSession, folder: str, out_dir: str | None = None,
                       threshold: float = 3.5) -> DataFrame:
    """Train, predict every user-by-movie cell, flag predictions above 3.5 and write matrices.

    Writes three wide CSV matrices under ``out_dir`` (a fresh folder below the
    checkpoint folder by default): ``observed`` (cell means, 0 where unrated),
    ``predicted`` and ``recommend`` (0/1), one line per user and one column per
    movie id. Returns the long-form predictions for every cell.
    """
    ensure_checkpoint_dir(spark)
    cells = written(_cells(spark, folder), "mf-ratings")
    model, _ = mf.train(cells, epochs=TRAIN_EPOCHS)
    out_dir = out_dir or new_work_dir(spark, "mf-matrices")
    positions = column_positions(model.items(), "movie_id")
    header = header_line(positions, "movie_id", "userId")
    write_wide_matrix(cells, "user_id", "movie_id", "rating", positions, f"{out_dir}/observed")
    lines = mf.prediction_lines(model, threshold)
    write_lines(spark, header, lines.select("k", F.col("predicted").alias("line")), f"{out_dir}/predicted")
    write_lines(spark, header, lines.select("k", F.col("flags").alias("line")), f"{out_dir}/recommend")
    return shape(mf.complete_matrix(model, cells, threshold),
                 "user_id bigint, movie_id bigint, observed double, dot double, "
                 "prediction double, recommend int")


def observed_matrix_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the observed user-by-title matrix as a wide CSV; return its lines.

    One column per distinct catalog title with a cell (in title order), 0
    where unrated; cells average repeated ratings and merge movies sharing a
    title.
    """
    ensure_checkpoint_dir(spark)
    cells = user_title_cells(T.ratings(spark, folder), T.movies(spark, folder)).checkpoint(eager=True)
    out_dir = out_dir or new_work_dir(spark, "observed-matrix")
    write_wide_matrix(cells, "user_id", "title", "rating", column_positions(cells, "title"), out_dir)
    return spark.read.text(out_dir)
