import duckdb
import numpy as np
import pandas as pd

from tidecast.sources.tables import SCHEMAS


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if str(df[c].dtype).startswith("datetime"):
            df[c] = pd.to_datetime(df[c]).dt.date
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    a, b = _norm(got), _norm(expected)
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xa, ya = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = (np.isnan(xa) & np.isnan(ya)) | np.isclose(xa, ya, rtol=rtol, atol=1e-9)
            assert ok.all(), f"column {c}: {xa[~ok][:5]} vs {ya[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            assert xs == ys, f"column {c} differs"
