"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["venda", "venda_snapshot", "usuario", "usuario_resposta", "usuario_json", "categoria", "requisicao_http"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(_norm(x)) if x is not None else "") for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" or nb[0] == "f":
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return na == nb


def assert_same_rows(spark_rows: list[tuple], expected: list[tuple], ordered: bool = False,
                     float_sort_digits: int = 6) -> None:
    def sort_key(row):
        return tuple((x is None, str(round(x, float_sort_digits)) if isinstance(x, float)
                      else repr(_norm(x)[1]) if x is not None else "") for x in row)

    got = list(spark_rows) if ordered else sorted(spark_rows, key=sort_key)
    exp = list(expected) if ordered else sorted(expected, key=sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e), f"row {i}: width {len(g)} != {len(e)}"
        for j, (x, y) in enumerate(zip(g, e)):
            assert _close(x, y), f"row {i} col {j}: {g!r} != {e!r}"


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, ordered=ordered)
