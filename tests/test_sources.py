"""Vendor CSV and training-log parsing, against hand-worked cases and line walkers."""

from __future__ import annotations

import datetime

import pandas as pd

from barsignal.session import read_table
from barsignal.sources import price_csv as PC
from barsignal.sources import training_logs as TL
from frames import assert_frames_match, spark_pdf
from reference_parsers import last_models, parse_csv, parse_logs


def lines_df(spark, name, text_lines):
    rows = [(name, i + 1, t) for i, t in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_dirty_csv_keeps_three_rows(spark):
    # Made-up export with one bad line of each kind.
    lines = lines_df(spark, "incoming/2020/ABCD_0001.csv", [
        "Date,Open,High,Low,Close,Adj_Close,Volume",
        "2020-1-2,1.0,1.0,1.0,1.0,2.0,10",
        "2020-1-3,bad,1.0,1.0,1.0,2.5,11",
        "2020-1-6,1.0,1.0,1.0,1.0,,12",
        "2020-1-7,1.0",
        "2020-1-8,null,null,null,null,null,null",
        "2020-01-09,1.0,1.0,1.0,1.0,3.0,5000000000",
        "",
        "2020-2-30,1.0,1.0,1.0,1.0,3.0,5",
    ])
    got = PC.price_csv_scan(lines).orderBy("line_no").collect()
    assert [r["trade_date"] for r in got] == [datetime.date(2020, 1, 2), datetime.date(2020, 1, 6),
                                              datetime.date(2020, 1, 9)]
    assert got[1]["adj_close"] is None and got[2]["volume"] == 5000000000
    assert {r["symbol"] for r in got} == {"ABCD"}
    rejects = [r["line_no"] for r in PC.price_csv_rejects(lines).collect()]
    assert sorted(rejects) == [3, 5, 6, 9]


def test_swapped_columns_and_byte_order_mark(spark):
    # Made-up export with the last two columns swapped and a BOM on the header.
    lines = lines_df(spark, "x/ZZZ_2.csv", [
        "\ufeffDate,Open,High,Low,Close,Volume,Adj_Close\r",
        "2021-03-04, 1.5 ,2,1,1.5,700,1.25\r",
    ])
    r = PC.price_csv_scan(lines).collect()[0]
    assert (r["volume"], r["adj_close"], r["open"]) == (700, 1.25, 1.5)


def test_daily_series_prefers_later_export(spark):
    a = lines_df(spark, "in/QQQ_0001.csv", ["Date,Open,High,Low,Close,Adj_Close,Volume",
                                            "2020-1-2,1,1,1,1,1,1"])
    b = lines_df(spark, "in/QQQ_0002.csv", ["Date,Open,High,Low,Close,Adj_Close,Volume",
                                            "2020-1-2,2,2,2,2,2,2", "2020-1-2,3,3,3,3,3,3"])
    out = PC.csv_daily_series(PC.price_csv_scan(a.unionByName(b))).collect()
    assert len(out) == 1 and out[0]["adj_close"] == 3.0


def test_csv_matches_line_walker(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        lines = read_table(spark, d, "price_csv_lines")
        scanned, rejected = parse_csv([tuple(r) for r in lines.collect()])
        got = spark_pdf(PC.price_csv_scan(lines))
        assert_frames_match(got, pd.DataFrame(scanned, columns=list(got.columns)),
                            ["file_name", "line_no"], rel=0, abs_=0)
        rej = spark_pdf(PC.price_csv_rejects(lines))
        assert_frames_match(rej, pd.DataFrame(rejected, columns=list(rej.columns)),
                            ["file_name", "line_no"])


LOG = [
    "start",
    "Epoch 0: w=[0. 0.], b=0.0, Cost=0.693147, LearningRate=0.0001",
    "Epoch 1: w=[ 1.5e-05",
    " -2.5e-05], b=1e-06, Cost=0.693147, LearningRate=5e-05",
    "Epoch 2: w=[3.0e-05 -5.0e-05], b=2e-06, Cost=0.69314, LearningRate=5e-05",
    "Cost stabilized, exit training.",
]


def test_log_records_and_curve(spark):
    lines = spark.createDataFrame([("runs/1/console-1.log", i + 1, t) for i, t in enumerate(LOG)],
                                  "log_file string, line_no int, line string")
    scan = TL.training_log_scan(lines).orderBy("epoch").collect()
    assert [(r["epoch"], r["cost"]) for r in scan] == [(0, 0.693147), (1, 0.693147), (2, 0.69314)]
    curve = TL.training_curve(TL.training_log_scan(lines)).orderBy("epoch").collect()
    assert [r["epoch"] for r in curve] == [1, 2]
    summary = TL.run_log_summary(lines, TL.training_log_scan(lines)).collect()[0]
    assert (summary["records"], summary["last_epoch"], summary["stabilized"]) == (3, 2, True)


def test_logs_match_line_walker(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        lines = read_table(spark, d, "training_log_lines")
        want = parse_logs([tuple(r) for r in lines.collect()])
        got = spark_pdf(TL.training_log_scan(lines))
        assert_frames_match(got, pd.DataFrame(want, columns=list(got.columns)),
                            ["log_file", "epoch"], rel=0, abs_=0)


def test_last_kept_step_makes_the_model(spark, small_dir, odd_dir):
    # Made-up runs: one whose last step is undone, one that undid all, one with an infinite cost.
    rises = ["Epoch 3: w=[9. 9.], b=9.0, Cost=0.7, LearningRate=1e-05"]
    undone = ["Epoch 0: w=[ 1.  2. ], b=1.0, Cost=0.5, LearningRate=0.1", "Epoch 1: b=1.0, Cost=0.1, LearningRate=0.1",
              "Epoch 2: w=[3. 4. 5.], b=1.0, Cost=0.6, LearningRate=0.05"]
    runs = {"a": LOG[:5] + rises, "b": undone, "c": [*LOG, "Epoch 9: w=[1.], b=1.0, Cost=inf, LearningRate=1"], "d": ["start"]}
    lines = spark.createDataFrame([(f, i, t) for f, text in runs.items() for i, t in enumerate(text)],
                                  "log_file string, line_no int, line string")
    assert sorted(tuple(r) for r in TL.final_models(lines).collect()) == [
        ("a", 2, [3e-05, -5e-05], 2e-06, 0.7), ("b", None, [0.0, 0.0, 0.0], 0.0, 0.6)]
    for d in (small_dir, odd_dir):
        lines = read_table(spark, d, "training_log_lines")
        got = spark_pdf(TL.final_models(lines))
        assert len(got) > 0
        assert_frames_match(got, pd.DataFrame(last_models([tuple(r) for r in lines.collect()]), columns=list(got.columns)),
                            ["log_file"], rel=0, abs_=0)
