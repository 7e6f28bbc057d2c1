"""Predicting delays of flights as they arrive, with a classifier fitted beforehand.

The saved model is loaded when the job starts and never refitted. Its weight tables are joined with
every micro-batch, which keeps all rows: a key that is missing or was never seen takes the prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.evaluate import predict
from tarmac.operators.model import load_model, score
from tarmac.operators.prepare import add_features
from tarmac.streaming.queries import append_files, start

SCORED_COLUMNS = ("FILE_NAME", "ARRIVED_AT", "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "DEST", "CRS_DEP_TIME", "SCORE", "PREDICTED_DELAY")


def score_arrivals(arrivals: DataFrame, model_path: str) -> DataFrame:
    """Every row of ``arrivals``, a stream or a table, with SCORE and PREDICTED_DELAY from the model saved at ``model_path``."""
    model, threshold = load_model(arrivals.sparkSession, model_path)
    return predict(score(add_features(arrivals), model), threshold).select(*SCORED_COLUMNS)


def start_scoring(
    stream: DataFrame, model_path: str, output: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the job that appends the scored rows of ``stream`` to ``output``, each exactly once."""
    return start(append_files(score_arrivals(stream, model_path), output), checkpoint, available_now, processing_time)
