"""Helpers shared by the tests: a SQL engine over table folders, row comparison, event rows."""

from __future__ import annotations

import math

import pytest

TABLES = ("rp_events", "ntuple_files", "runs", "datasets", "optics", "cut_params")


def duck(tables_dir: str):
    """A DuckDB connection with the folder's tables registered as views."""
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is not None and type(value).__name__ == "Timestamp":
        return value.to_pydatetime().replace(tzinfo=None)
    if value is not None and type(value).__name__ == "datetime":
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.sql(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], res.columns


def assert_same_rows(got, want, rel: float = 1e-12):
    """Equal as multisets of rows, doubles compared to a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert _close(g, w, rel), f"row {g} != {w}"


def compare_with_sql(spark_df, tables_dir: str, sql: str, rel: float = 1e-12):
    con = duck(tables_dir)
    want, columns = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(columns), f"{spark_df.columns} != {columns}"
    assert_same_rows(rows_of_spark(spark_df), want, rel)


def track(valid=True, x=0.0, y=0.0, chi2ndf=1.0):
    """A pot track struct value."""
    return {"valid": valid, "x": x, "y": y, "chi2ndf": chi2ndf}


def event_row(event_id, file_id=1, run_no=10401, timestamp=1444880900, pots=None, event_info=True, daq_error=0):
    """One event row in the declared schema; pots maps pot id -> track dict or None.

    Pots not given are invalid tracks at the origin.
    """
    from diffract.config import ALL_POTS, pot_column

    pots = pots or {}
    row = {
        "event_id": event_id,
        "file_id": file_id,
        "event_info_": (
            {"run_no": run_no, "event_no": event_id, "timestamp": timestamp, "daq_error": daq_error}
            if event_info
            else None
        ),
        "trigger_data_": {"bunch_num": 1, "event_num": event_id, "input_status_bits": 0},
    }
    for p in ALL_POTS:
        row[pot_column(p)] = pots.get(p, track(False)) if p in pots else track(False)
    return row


def events_frame(spark, rows):
    from diffract.sources.events import EVENT_SCHEMA

    ordered = [tuple(r[f.name] for f in EVENT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(ordered, EVENT_SCHEMA)
