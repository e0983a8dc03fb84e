"""Vendor CSV exports, stored one physical line per row, parsed into price rows.

Each file is one export of one symbol. Line 1 is its header; the header names
decide which field is which, so files that swap the last two columns parse
the same. A data line gives a row only if it has exactly seven fields, a real
``year-month-day`` date and, in every other field, nothing or a valid number.
Everything else (blank lines, repeated headers, ``null`` rows, ``n/a``,
thousands separators, short or long lines, bad dates) is rejected.

Parsing is a projection over the lines joined to their file's header, so it
is spread over the cluster like any scan; no file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.operators.series import date_granule

# The seven header names of a price export.
CSV_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"]
OUTPUT_NAMES = {"Date": "trade_date", "Open": "open", "High": "high", "Low": "low",
                "Close": "close", "Adj_Close": "adj_close", "Volume": "volume"}

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def clean_text(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def fields(line: Column) -> Column:
    """The comma-separated fields of a cleaned line, each trimmed of spaces."""
    return F.transform(F.split(clean_text(line), ",", -1), lambda f: F.trim(f))


def symbol_of(file_name: Column) -> Column:
    """The ticker: last path segment of the file name, up to its first underscore."""
    return F.substring_index(F.substring_index(file_name, "/", -1), "_", 1)


def _number(text: Column, pattern: str, to: str) -> tuple[Column, Column]:
    """(value, ok): NULL for an empty field; ok is False for a non-number."""
    empty = text == F.lit("")
    value = F.when(empty, F.lit(None).cast(to)).otherwise(
        F.when(text.rlike(pattern), text.try_cast(to)))
    ok = empty | value.isNotNull()
    return value, ok


def header_layout(lines: DataFrame) -> DataFrame:
    """Per file: the position (1-based) of every column name in its header.

    A file whose header lacks a name, or repeats one, gets a NULL layout and
    all its lines are rejected.
    """
    head = lines.filter(F.col("line_no") == 1).select("file_name", fields(F.col("line")).alias("h"))
    pos = {c: F.array_position(F.col("h"), F.lit(c)).cast("int") for c in CSV_COLUMNS}
    valid = (F.size("h") == F.lit(len(CSV_COLUMNS))) & (F.size(F.array_distinct("h")) == F.size("h"))
    for p in pos.values():
        valid = valid & (p > 0)
    return head.select("file_name", *[F.when(valid, p).alias(f"_at_{c}") for c, p in pos.items()])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every data line (not line 1) with its parsed values and a ``parsed`` flag."""
    layout = header_layout(lines)
    data = lines.filter(F.col("line_no") != 1).join(layout, "file_name", "left")
    f = fields(F.col("line"))
    df = data.withColumn("_f", f)
    values, checks = {}, [F.size("_f") == F.lit(len(CSV_COLUMNS)), F.col("_at_Date").isNotNull()]
    date_text = F.try_element_at("_f", F.col("_at_Date"))
    values["trade_date"] = F.when(date_text.rlike(DATE_PATTERN),
                                  F.try_to_date(date_text, "yyyy-M-d"))
    checks.append(values["trade_date"].isNotNull())
    for c in CSV_COLUMNS[1:]:
        text = F.try_element_at("_f", F.col(f"_at_{c}"))
        if c == "Volume":
            v, ok = _number(text, INTEGER_PATTERN, "bigint")
        else:
            v, ok = _number(text, DECIMAL_PATTERN, "double")
        values[OUTPUT_NAMES[c]] = v
        checks.append(ok)
    parsed = checks[0]
    for c in checks[1:]:
        parsed = parsed & c
    # Out-of-range positions only occur on lines that fail the field count.
    safe = F.size("_f") == F.lit(len(CSV_COLUMNS))
    out = df.select(
        "file_name", "line_no", "line",
        F.when(safe, parsed).otherwise(F.lit(False)).alias("parsed"),
        *[F.when(safe, v).alias(k) for k, v in values.items()])
    blank = F.trim(clean_text(F.col("line"))) == F.lit("")
    return out.withColumn("blank", blank)


def price_rows(parsed: DataFrame) -> DataFrame:
    """The price rows among parsed lines."""
    parsed = parsed.filter(F.col("parsed") & ~F.col("blank"))
    return parsed.select("file_name", "line_no", symbol_of(F.col("file_name")).alias("symbol"),
                         "trade_date", "open", "high", "low", "close", "adj_close", "volume")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The non-blank lines among parsed ones that give no row."""
    return (parsed.filter(~F.col("parsed") & ~F.col("blank"))
            .select("file_name", "line_no", "line"))


def price_csv_scan(lines: DataFrame) -> DataFrame:
    """Typed price rows of every well-formed data line."""
    return price_rows(parse_lines(lines))


def price_csv_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank data lines that give no row, with their original text."""
    return rejected_lines(parse_lines(lines))


def csv_daily_series(scanned: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): the latest export's line wins."""
    latest = Window.partitionBy("symbol", "trade_date").orderBy(
        F.col("file_name").desc(), F.col("line_no").desc())
    ranked = scanned.withColumn("_rank", F.row_number().over(latest)).filter(F.col("_rank") == 1)
    return ranked.select("symbol", "trade_date", "open", "high", "low", "close", "adj_close",
                         "volume")


def csv_granule(trade_date: Column) -> Column:
    """Time granule used to number daily CSV series without a per-series task."""
    return date_granule(trade_date, 7)
