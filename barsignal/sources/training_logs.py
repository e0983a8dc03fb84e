"""Console logs of training runs, stored one physical line per row.

A record starts at a line ``Epoch <k>:`` and continues over the immediately
following lines that begin with a space (printed arrays wrap). Records are
reassembled per run with a window over line numbers. Epoch, cost and learning
rate are extracted with regular expressions; everything else in a log
(start markers, warnings, progress bars, stop messages, tracebacks) is noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A number as the trainer prints it: decimal with optional sign, fraction and
# exponent, or nan / inf in any case.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf)"
RECORD_START = r"^Epoch ([0-9]+):"
COST_AND_RATE = rf"Cost=({NUMBER}).*?, LearningRate=({NUMBER})"
WEIGHTS = r"\bw=\[([^\]]*)\]"
BIAS = rf"\bb=({NUMBER})"
STOP_MESSAGE = "Cost stabilized, exit training."


def _to_double(text: Column) -> Column:
    low = F.lower(text)
    return (F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
             .when(low.isin("inf", "+inf"), F.lit(float("inf")))
             .when(low == "-inf", F.lit(float("-inf")))
             .otherwise(text.try_cast("double")))


def records(lines: DataFrame) -> DataFrame:
    """Reassembled records: log_file, start line_no and the joined text."""
    starts = F.col("line").rlike(RECORD_START)
    cont = F.col("line").startswith(" ")
    w = Window.partitionBy("log_file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    grouped = lines.withColumn("_head", F.max(F.when(~cont, F.col("line_no"))).over(w)) \
                   .withColumn("_is_start", starts)
    heads = grouped.filter(F.col("_is_start")).select("log_file", F.col("line_no").alias("_head"))
    parts = grouped.filter(F.col("_head").isNotNull()).join(heads, ["log_file", "_head"])
    joined = parts.groupBy("log_file", "_head").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), " ")
    return joined.select("log_file", F.col("_head").alias("line_no"), text.alias("text"))


def counted_records(lines: DataFrame) -> DataFrame:
    """Records with a cost and a learning rate: both, the epoch, and the record's place and text."""
    rec = records(lines)
    m = F.regexp_extract("text", COST_AND_RATE, 0) != F.lit("")
    return rec.filter(m).select(
        "log_file", "line_no", "text",
        F.regexp_extract("text", RECORD_START, 1).cast("int").alias("epoch"),
        _to_double(F.regexp_extract("text", COST_AND_RATE, 1)).alias("cost"),
        _to_double(F.regexp_extract("text", COST_AND_RATE, 2)).alias("learning_rate"))


def training_log_scan(lines: DataFrame) -> DataFrame:
    """One row per counted record: log_file, epoch, cost, learning_rate."""
    return counted_records(lines).select("log_file", "epoch", "cost", "learning_rate")


def final_models(lines: DataFrame) -> DataFrame:
    """The model each run ended with: log_file, epoch, weights, bias and the last record's cost.

    A record prints the weights and bias right after its step. The trainer's adaptive rate then
    undoes the first step, and every step whose record costs more than the record before. So
    the last step that was kept made the final model. If none was, the model is all zeros and
    its epoch NULL. Records that lack weights or a bias are passed over; a run with a NaN or
    infinite cost has no model.
    """
    printed = F.split(F.trim(F.regexp_replace(F.regexp_extract("text", WEIGHTS, 1), r"\s+", " ")), " ")
    steps = (counted_records(lines)
             .withColumn("weights", F.transform(printed, _to_double))
             .withColumn("bias", _to_double(F.regexp_extract("text", BIAS, 1)))
             .filter(F.col("bias").isNotNull() & F.forall("weights", lambda w: w.isNotNull())))
    run = Window.partitionBy("log_file").orderBy("line_no")
    kept = F.col("cost") <= F.lag("cost").over(run)
    step = F.struct("epoch", "weights", "bias", "cost")
    runs = steps.withColumn("kept", kept).groupBy("log_file").agg(
        F.max_by(step, "line_no").alias("last"), F.max_by(step, F.when(F.col("kept"), F.col("line_no"))).alias("final"),
        F.bool_and(F.abs("cost") < float("inf")).alias("finite"))
    zeros = F.transform("last.weights", lambda w: F.lit(0.0))
    return runs.filter("finite").select(
        "log_file", "final.epoch", F.coalesce("final.weights", zeros).alias("weights"),
        F.coalesce("final.bias", F.lit(0.0)).alias("bias"), F.col("last.cost").alias("last_cost"))


def training_curve(scanned: DataFrame) -> DataFrame:
    """Cost by epoch per run, without each run's first record."""
    w = Window.partitionBy("log_file").orderBy("epoch")
    return (scanned.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") > 1)
                   .select("log_file", "epoch", "cost"))


def run_log_summary(lines: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per run: records, epoch range, last cost, and how the run ended."""
    flags = lines.groupBy("log_file").agg(
        F.bool_or(F.trim("line") == F.lit(STOP_MESSAGE)).alias("stabilized"),
        F.bool_or(F.col("line").startswith("Traceback")).alias("failed"))
    finite = ~(F.isnan("cost") | (F.abs("cost") == F.lit(float("inf"))))
    stats = scanned.groupBy("log_file").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min("epoch").alias("first_epoch"),
        F.max(F.struct("epoch", "cost")).alias("_last"),
        F.bool_or(~finite).alias("non_finite"))
    out = flags.join(stats, "log_file", "left")
    return out.select(
        "log_file", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "first_epoch", F.col("_last.epoch").alias("last_epoch"),
        F.col("_last.cost").alias("last_cost"), "stabilized", "failed",
        F.coalesce("non_finite", F.lit(False)).alias("non_finite"))
