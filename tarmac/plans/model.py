"""Plans for risk profiles, the log-odds classifier, threshold tuning and evaluation.

All use the reproducible keyed split of clean flights: buckets 0-69 train,
70-84 validation, 85-99 test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import backtest
from tarmac.operators import evaluate as E
from tarmac.operators import model as M
from tarmac.operators import reports as R
from tarmac.operators.calibrate import add_probability
from tarmac.operators.live import compare_live_model, with_live_delay
from tarmac.operators.prepare import add_features
from tarmac.plans.flights import KEYED_ROWS_SQL
from tarmac.plans.inputs import clean_input, keyed_input, keyed_model, train_rows
from tarmac.plans.sqltext import mean2, rate2
from tarmac.schema import FLIGHT_KEY
from tarmac.sources.layers import CURATED, materialize, read_layer, scratch_root, write_layer

# ---------------------------------------------------------------- risk profiles


def _profile(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    keys, prefix = R.RISK_PROFILES[name]
    profile = R.risk_profile(train_rows(keyed_input(spark, data_dir)), keys, prefix)
    return R.ordered_profile(profile, name)


def airline_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline on train rows: mean departure delay and percent delayed, by rate descending."""
    return _profile(spark, data_dir, "airline_risk_profile")


def route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route on train rows: mean departure delay and percent delayed."""
    return _profile(spark, data_dir, "route_risk_profile")


def hour_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheduled departure hour on train rows: mean departure delay and percent delayed."""
    return _profile(spark, data_dir, "hour_risk_profile")


def month_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of year on train rows: mean departure delay and percent delayed."""
    return _profile(spark, data_dir, "month_risk_profile")


def top_risk_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with the highest train delay rate."""
    return R.top_k(airline_risk(spark, data_dir), "airline_delay_rate", 10, ("AIRLINE_CODE",))


def top_risk_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten departure hours with the highest train delay rate."""
    return R.top_k(hour_risk(spark, data_dir), "hour_delay_rate", 10, (F.asc_nulls_first("DEP_HOUR"),))


def hour_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure hours by train delay rate, the first twenty."""
    return R.top_k(hour_risk(spark, data_dir), "hour_delay_rate", 20, (F.asc_nulls_first("DEP_HOUR"),))


TRAIN_ROWS_SQL = f"SELECT * FROM ({KEYED_ROWS_SQL}) WHERE split = 'train'"


def _profile_sql(keys: str, prefix: str, order: str) -> str:
    return f"""
SELECT {keys}, {mean2("DEP_DELAY")} AS {prefix}_avg_delay, {rate2("IS_DELAYED")} AS {prefix}_delay_rate
FROM ({TRAIN_ROWS_SQL}) GROUP BY {keys} ORDER BY {order}
"""


AIRLINE_RISK_SQL = _profile_sql("AIRLINE_CODE", "airline", "airline_delay_rate DESC, AIRLINE_CODE")
ROUTE_RISK_SQL = _profile_sql("ORIGIN, DEST", "route", "route_delay_rate DESC, ORIGIN, DEST")
HOUR_RISK_SQL = _profile_sql("DEP_HOUR", "hour", "DEP_HOUR NULLS FIRST")
MONTH_RISK_SQL = _profile_sql("FL_MONTH", "month", "FL_MONTH NULLS FIRST")
TOP_RISK_AIRLINES_SQL = f"SELECT * FROM ({AIRLINE_RISK_SQL}) ORDER BY airline_delay_rate DESC, AIRLINE_CODE LIMIT 10"
TOP_RISK_HOURS_SQL = f"SELECT * FROM ({HOUR_RISK_SQL}) ORDER BY hour_delay_rate DESC, DEP_HOUR NULLS FIRST LIMIT 10"
HOUR_RANKING_SQL = f"SELECT * FROM ({HOUR_RISK_SQL}) ORDER BY hour_delay_rate DESC, DEP_HOUR NULLS FIRST LIMIT 20"

# ---------------------------------------------------------------- fit


def global_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: train rows, delayed train rows, their rate and its log-odds; fails on one class."""
    pr = M.prior(train_rows(keyed_input(spark, data_dir)))
    return spark.createDataFrame([(pr.n, pr.n_pos, pr.p, pr.prior_lo)], "n bigint, n_pos bigint, p double, prior_lo double")


PRIOR_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(IS_DELAYED) AS BIGINT) AS n_pos,
       CAST(sum(IS_DELAYED) AS DOUBLE) / count(*) AS p,
       ln((CAST(sum(IS_DELAYED) AS DOUBLE) / count(*)) / (1 - CAST(sum(IS_DELAYED) AS DOUBLE) / count(*))) AS prior_lo
FROM ({TRAIN_ROWS_SQL})
"""
GLOBAL_PRIOR_SQL = PRIOR_SQL


def log_odds_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve weight tables in one long table, fitted in one pass over train rows."""
    _, model = keyed_model(spark, data_dir)
    return M.weights_long(model)


def feature_weights(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    """The weight table of one feature: its key columns and ``lo_<feature>``."""
    _, model = keyed_model(spark, data_dir, {feature: M.FEATURES[feature]})
    return model.table(feature)


def airline_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "airline")


def route_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "route")


def hour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "hour")


def month_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "month")


def dow_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "dow")


def dist_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "dist")


def origin_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "origin")


def dest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "dest")


def airline_hour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "airline_hour")


def origin_hour_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "origin_hour")


def route_month_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "route_month")


def airline_dow_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_weights(spark, data_dir, "airline_dow")


def _weight_sql(name: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    return (
        f"SELECT {k}, ln(q / (1 - q)) AS lo_{name} FROM ("
        f"SELECT {k}, (CAST(sum(IS_DELAYED) AS DOUBLE) + 50 * (SELECT p FROM ({PRIOR_SQL}))) / (count(*) + 50) AS q "
        f"FROM ({TRAIN_ROWS_SQL}) GROUP BY {k})"
    )


# One weight table per feature (DuckDB SQL), named lo_<feature>.
FEATURE_WEIGHTS_SQL: dict[str, str] = {name: _weight_sql(name, keys) for name, keys in M.FEATURES.items()}
AIRLINE_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["airline"]
ROUTE_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["route"]
HOUR_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["hour"]
MONTH_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["month"]
DOW_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["dow"]
DIST_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["dist"]
ORIGIN_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["origin"]
DEST_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["dest"]
AIRLINE_HOUR_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["airline_hour"]
ORIGIN_HOUR_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["origin_hour"]
ROUTE_MONTH_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["route_month"]
AIRLINE_DOW_WEIGHTS_SQL = FEATURE_WEIGHTS_SQL["airline_dow"]


def _long_weight_sql() -> str:
    parts = []
    for name, keys in M.FEATURES.items():
        cols = ", ".join(k if k in keys else f"CAST(NULL AS {M._key_type(k).upper()}) AS {k}" for k in M.KEY_COLUMNS)
        parts.append(f"SELECT '{name}' AS feature, {cols}, lo_{name} AS weight FROM ({FEATURE_WEIGHTS_SQL[name]})")
    return "\nUNION ALL\n".join(parts)


LOG_ODDS_WEIGHTS_SQL = _long_weight_sql()

# ---------------------------------------------------------------- scoring

LOOKUP_COLUMNS = tuple(f"lo_{name}" for name in M.FEATURES)


def weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with the twelve weights attached, the prior where a key is NULL or unseen."""
    keyed, model = keyed_model(spark, data_dir)
    held_out = keyed.filter(F.col("split") != F.lit("train"))
    return M.attach_weights(held_out, model).select(*FLIGHT_KEY, "DISTANCE", "split", *LOOKUP_COLUMNS)


def _scored_sql() -> str:
    prior_lo = f"(SELECT prior_lo FROM ({PRIOR_SQL}))"
    joins, looks = [], []
    for name, keys in M.FEATURES.items():
        on = " AND ".join(f"k.{c} = w_{name}.{c}" for c in keys)
        joins.append(f"LEFT JOIN ({FEATURE_WEIGHTS_SQL[name]}) w_{name} ON {on}")
        looks.append(f"coalesce(w_{name}.lo_{name}, {prior_lo}) AS lo_{name}")
    total = " + ".join(LOOKUP_COLUMNS)
    return f"""
SELECT *, ({total}) - 11 * {prior_lo} AS SCORE FROM (
  SELECT k.*, {", ".join(looks)}
  FROM ({KEYED_ROWS_SQL}) k
  {" ".join(joins)}
)
"""


SCORED_ROWS_SQL = _scored_sql()

WEIGHT_LOOKUP_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, DISTANCE, split, {", ".join(LOOKUP_COLUMNS)}
FROM ({SCORED_ROWS_SQL}) WHERE split <> 'train'
"""


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with its split, label and additive log-odds score."""
    keyed, model = keyed_model(spark, data_dir)
    return M.score(keyed.select(*FLIGHT_KEY, *M.KEY_COLUMNS[3:], "DISTANCE", "split", "IS_DELAYED"), model).select(
        *FLIGHT_KEY, "DISTANCE", "split", "IS_DELAYED", "SCORE"
    )


SCORE_FLIGHTS_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, DISTANCE, split, IS_DELAYED, SCORE
FROM ({SCORED_ROWS_SQL})
"""

# ---------------------------------------------------------------- tuning


def _scored_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    keyed, model = keyed_model(spark, data_dir)
    rows = keyed.filter(F.col("split") == F.lit(split))
    return M.score(rows, model)


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """SCORE and IS_DELAYED of validation rows, written once: the tuning steps read them several times."""
    return materialize(_scored_split(spark, data_dir, "validation").select("SCORE", "IS_DELAYED"), "validation-scores")


def candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """39 approximate validation-score quantiles at i/40 (rank error at most 0.002 n)."""
    return E.approx_candidates(validation_scores(spark, data_dir))


def exact_candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation score at each rank ceil(i n / 40), i = 1..39."""
    return E.exact_candidates(validation_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation confusion matrix at every exact candidate."""
    val = validation_scores(spark, data_dir)
    return E.threshold_sweep(val, E.exact_candidates(val))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, balanced accuracy, F1, precision and recall (fractions) at every exact candidate."""
    return E.validation_metrics(threshold_sweep(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact candidate with the highest validation balanced accuracy, lowest i on ties."""
    return E.best_threshold(validation_metrics(spark, data_dir))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold chosen from approximate candidates, with its exact validation balanced accuracy."""
    val = validation_scores(spark, data_dir)
    return E.best_threshold(E.validation_metrics(E.threshold_sweep(val, E.approx_candidates(val)))).select(
        "threshold", "balanced_accuracy"
    )


VALIDATION_SCORES_SQL = f"SELECT SCORE, IS_DELAYED FROM ({SCORED_ROWS_SQL}) WHERE split = 'validation'"

EXACT_CANDIDATE_THRESHOLDS_SQL = f"""
SELECT CAST(t.i AS INTEGER) AS i, v.SCORE AS threshold
FROM range(1, 40) t(i)
JOIN (SELECT SCORE, row_number() OVER (ORDER BY SCORE) AS rk, count(*) OVER () AS n
      FROM ({VALIDATION_SCORES_SQL})) v
  ON v.rk = (t.i * v.n + 39) // 40
ORDER BY i
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT c.i, c.threshold,
  CAST(count(*) FILTER (WHERE v.SCORE > c.threshold AND v.IS_DELAYED = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE v.SCORE > c.threshold AND v.IS_DELAYED <> 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE v.SCORE <= c.threshold AND v.IS_DELAYED = 1) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE v.SCORE <= c.threshold AND v.IS_DELAYED <> 1) AS BIGINT) AS tn
FROM ({EXACT_CANDIDATE_THRESHOLDS_SQL}) c, ({VALIDATION_SCORES_SQL}) v
GROUP BY c.i, c.threshold ORDER BY c.i
"""

VALIDATION_METRICS_SQL = f"""
SELECT i, threshold,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN 0.0
       ELSE (CAST(tp AS DOUBLE) / (tp + fn) + CAST(tn AS DOUBLE) / (tn + fp)) / 2 END AS balanced_accuracy,
  CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1,
  pr AS precision, rc AS recall
FROM (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS pr,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS rc
  FROM ({THRESHOLD_SWEEP_SQL})
) ORDER BY i
"""

BEST_THRESHOLD_SQL = f"""
SELECT i, threshold, balanced_accuracy FROM (
  SELECT CAST(i AS INTEGER) AS i, threshold, balanced_accuracy, 0 AS fallback FROM ({VALIDATION_METRICS_SQL})
  WHERE balanced_accuracy > 0
  UNION ALL SELECT CAST(NULL AS INTEGER), 0.0, 0.0, 1
) ORDER BY fallback, balanced_accuracy DESC, i LIMIT 1
"""

STRENGTHS = (5.0, 10.0, 50.0, 100.0, 500.0, 1000.0, 5000.0)


def weights_strength_sweep(spark: SparkSession, data_dir: str, strengths: Sequence[float] = STRENGTHS) -> DataFrame:
    """Validation balanced accuracy of the classifier for each smoothing strength, and which one is best.

    The train rows are counted once; each strength turns the same counts into weights. Ties go to the
    lowest strength. Test rows play no part.
    """
    keyed, model = keyed_model(spark, data_dir)
    val = keyed.filter(F.col("split") == F.lit("validation")).select(*M.KEY_COLUMNS, "IS_DELAYED")
    by = ["strength"]
    scores = M.score_strengths(val, model, strengths).select(*by, "SCORE", "IS_DELAYED")
    best = E.best_threshold(E.validation_metrics(E.sweep_groups(E.score_totals(scores, by), by), by), by).collect()
    found = {r.strength: (r.threshold, r.balanced_accuracy) for r in best}
    rows = [(float(s), *found.get(float(s), (0.0, 0.0))) for s in sorted(strengths)]
    chosen = max(rows, key=lambda row: (row[2], -row[0]))
    return spark.createDataFrame(
        [(*row, row is chosen) for row in rows], "strength double, threshold double, balanced_accuracy double, chosen boolean"
    )


def fit_and_save(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the classifier on train flights, tune its threshold on validation flights and save both to ``path``."""
    keyed, model = keyed_model(spark, data_dir)
    val = materialize(M.score(keyed.filter(F.col("split") == F.lit("validation")), model).select("SCORE", "IS_DELAYED"), "validation-scores")
    best = E.best_threshold(E.validation_metrics(E.threshold_sweep(val, E.exact_candidates(val))))
    M.save_model(model, E.chosen_threshold(best), path)


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of delay of every test flight, from its score (to 6 decimals) and the validation flights."""
    keyed, model = keyed_model(spark, data_dir)
    held = M.score(keyed.filter(F.col("split") != F.lit("train")), model).withColumn("SCORE", F.round("SCORE", 6))
    held = materialize(held.select(*FLIGHT_KEY, "IS_DELAYED", "SCORE", "split"), "heldout-scores")
    test, val = (held.filter(F.col("split") == F.lit(s)).drop("split") for s in ("test", "validation"))
    return add_probability(test, val)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the classifier predicts a year's delays when fitted and tuned on the years before it."""
    return backtest.yearly_backtest(add_features(clean_input(spark, data_dir)).withColumn(backtest.YEAR, F.year("FL_DATE")))


def live_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the classifier gains on test flights from knowing how late flights have just left the same airport."""
    return compare_live_model(with_live_delay(keyed_input(spark, data_dir)))


# ---------------------------------------------------------------- evaluation


def _predicted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed, model = keyed_model(spark, data_dir)
    held = M.score(keyed.filter(F.col("split") != F.lit("train")), model)
    held = materialize(held.select(*dict.fromkeys([*FLIGHT_KEY, *PREDICTION_COLUMNS[:-1]]), "split"), "heldout-scores")
    val = held.filter(F.col("split") == F.lit("validation")).select("SCORE", "IS_DELAYED")
    threshold = E.chosen_threshold(E.best_threshold(E.validation_metrics(E.threshold_sweep(val, E.exact_candidates(val)))))
    return E.predict(held.filter(F.col("split") == F.lit("test")), threshold)


def classify_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with score, label and prediction at the tuned threshold."""
    return _predicted_test(spark, data_dir).select(*FLIGHT_KEY, "DISTANCE", "SCORE", "IS_DELAYED", "PREDICTED_DELAY")


PREDICTED_TEST_SQL = f"""
SELECT s.*, CAST(CASE WHEN s.SCORE > b.threshold THEN 1 ELSE 0 END AS INTEGER) AS PREDICTED_DELAY
FROM ({SCORED_ROWS_SQL}) s, ({BEST_THRESHOLD_SQL}) b
WHERE s.split = 'test'
"""

CLASSIFY_FLIGHTS_SQL = f"""
SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, DEST, CRS_DEP_TIME, DISTANCE, SCORE, IS_DELAYED, PREDICTED_DELAY
FROM ({PREDICTED_TEST_SQL})
"""

PREDICTION_COLUMNS = ("AIRLINE_CODE", "ORIGIN", "DEST", "FL_MONTH", "DEP_HOUR", "DISTANCE", "SCORE", "IS_DELAYED", "PREDICTED_DELAY")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated predictions table of test rows: written to its folder, replacing it, and read back."""
    root = scratch_root(spark, "predictions")
    write_layer(_predicted_test(spark, data_dir).select(*PREDICTION_COLUMNS), root, CURATED, "predictions")
    return read_layer(spark, root, CURATED, "predictions")


PREDICTION_TABLE_SQL = f"SELECT {', '.join(PREDICTION_COLUMNS)} FROM ({PREDICTED_TEST_SQL})"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test confusion matrix at the tuned threshold: total, tp, fp, fn, tn."""
    return E.confusion(_predicted_test(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE IS_DELAYED = 1 AND PREDICTED_DELAY = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE IS_DELAYED <> 1 AND PREDICTED_DELAY = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE IS_DELAYED = 1 AND PREDICTED_DELAY <> 1) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE IS_DELAYED <> 1 AND PREDICTED_DELAY <> 1) AS BIGINT) AS tn
FROM ({PREDICTED_TEST_SQL})
"""


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy, baseline accuracy, balanced accuracy, precision, recall and F1 in percent."""
    return E.holdout_metrics(confusion_matrix(spark, data_dir))


HOLDOUT_METRICS_SQL = f"""
SELECT
  CASE WHEN total = 0 THEN 0.0 ELSE CAST(tp + tn AS DOUBLE) / total END * 100 AS accuracy,
  CASE WHEN total = 0 THEN 0.0 ELSE CAST(tn + fp AS DOUBLE) / total END * 100 AS baseline_accuracy,
  (CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END
   + CASE WHEN tn + fp = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fp) END) / 2 * 100 AS balanced_accuracy,
  pr AS precision, rc AS recall,
  CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1
FROM (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END * 100 AS pr,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END * 100 AS rc
  FROM ({CONFUSION_MATRIX_SQL})
)
"""
