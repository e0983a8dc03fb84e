"""WARC archives read back by their index, and URL verdicts."""

from __future__ import annotations

import hashlib

import pandas as pd

from barsignal.llm import url_filter, warc
from barsignal.session import new_work_dir

PAGES = "page_id long, url string, html string, record_type string"


def test_archives_round_trip(spark):
    large, small = "<p>é" * 400, "<p>small"
    html = [large, small, None, "", large, small, "x\r\n\r\ny" * 300, large]
    pages = spark.createDataFrame([(i, f"http://a.b/{i}\r\nX: y" if i % 2 else None, h, "clash") for i, h in enumerate(html)], PAGES)
    found = warc.round_trip(pages, new_work_dir(spark, "test")).toPandas().set_index("page_id").sort_index()
    assert list(found["payload_bytes"]) == [len((h or "").encode()) for h in html]
    assert list(found["payload_digest"]) == [hashlib.sha1((h or "").encode()).hexdigest() for h in html]
    assert list(found.index[found["record_type"] == "revisit"]) == [0, 4]
    assert list(found["refers_to"].dropna()) == [7, 7] and found["refers_to"].notna().sum() == 2


def test_repeated_rows_are_archived_as_often_as_they_occur(spark):
    rows = [(i, None, "<p>page" * 300, "") for i in (1, 2, 2, 1, 2)] + [(3, None, "small", "")] * 2
    found = warc.round_trip(spark.createDataFrame(rows, PAGES), new_work_dir(spark, "test")).toPandas()
    kinds = sorted(zip(found["page_id"], found["record_type"], found["payload_bytes"]))
    assert kinds == [(1, "revisit", 2100)] * 2 + [(2, "response", 2100)] * 3 + [(3, "response", 5)] * 2


def test_selected_records_are_read_by_their_ranges(spark):
    folder = new_work_dir(spark, "test")
    pages = spark.createDataFrame([(i, f"http://a.b/{i}", f"page {i} " * (i % 50), "") for i in range(300)], PAGES)
    index = warc.write(pages, folder)
    found = warc.read(index.filter("page_id % 7 = 3"), folder).toPandas()
    assert sorted(found["page_id"]) == [i for i in range(300) if i % 7 == 3]
    assert all(bytes(p).decode() == f"page {i} " * (i % 50) for i, p in zip(found["page_id"], found["payload"]))
    assert warc.write(pages.limit(0), new_work_dir(spark, "test")).count() == 0


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {1: "http://A.example.NET/en/x", 2: "https://example.net/de/", 3: "http://x.example.com/de/1?q", 4: "http://example.org/fr/",
            5: "http://notexample.com/de/", 6: None, 7: "no scheme", 8: "http://host.net?x=/y", 9: "a://b://c.net/d", 10: "http://x.net/"}
    pages = spark.createDataFrame([(i, u, "", "") for i, u in urls.items()], PAGES)
    found = url_filter.judge(pages).toPandas().set_index("page_id").sort_index()
    rules = found["rule"].where(found["rule"].notna(), None)
    assert list(rules) == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, "net/"]
    assert list(found["verdict"][[1, 2, 3, 4, 10]]) == ["allow", "block", "block", "allow", "block"]
    assert found.loc[1, ["host", "path"]].tolist() == ["a.example.net", "/en/x"]
    assert found.loc[8, ["host", "path"]].tolist() == ["host.net", ""]
    assert found.loc[6, ["host", "path"]].tolist() == found.loc[7, ["host", "path"]].tolist() == ["", ""]
    assert found["verdict"].isin(["allow", "block"]).all()


def test_models_judge_unruled_urls_by_their_writing(spark):
    rules = (url_filter.Rule("allow", "good.test", "/"), url_filter.Rule("block", "bad.test", "/"))
    rows = [(i, f"http://{'news' if i % 2 else 'casino'}{i}.{'good' if i % 2 else 'bad'}.test/{'article' if i % 2 else 'win-cash'}/{i}", "", "")
            for i in range(400)]
    rows += [(1000, "http://other.site/article/9", "", ""), (1001, "http://other.site/win-cash/casino", "", "")]
    found = url_filter.judge(spark.createDataFrame(rows, PAGES), rules).toPandas().set_index("page_id")
    assert found.loc[1000, "verdict"] == "allow" and found.loc[1001, "verdict"] == "block"


def test_verdicts_on_an_empty_table(spark):
    found = url_filter.judge(spark.createDataFrame([], PAGES))
    assert isinstance(found.toPandas(), pd.DataFrame) and found.count() == 0
