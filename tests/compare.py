import sys, time, duckdb, math
import datetime as _dt
import numpy as np
import pandas as pd


def norm(df):
    df = df.copy(); floats = []
    for c in df.columns:
        vals = [v for v in df[c].tolist() if v is not None and not (isinstance(v, float) and math.isnan(v))]
        if 'datetime' in str(df[c].dtype) or (vals and isinstance(vals[0], (_dt.date, _dt.datetime))):
            s_ = pd.to_datetime(df[c]); df[c] = [None if pd.isna(v) else v.strftime('%Y-%m-%d %H:%M:%S.%f') for v in s_]
        elif str(df[c].dtype).lower().startswith(('float','int','uint')) or (vals and isinstance(vals[0], (int, float, np.number)) and not isinstance(vals[0], bool)):
            df[c] = pd.to_numeric(df[c], errors='coerce').astype('float64')
            if (df[c].dropna() % 1 != 0).any(): floats.append(c)
            else: df[c] = df[c].map(lambda v: None if pd.isna(v) else str(int(v)))
        else:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v,float) and math.isnan(v)) else (str(sorted(v.items())) if isinstance(v, dict) else str(v)))
    return df, floats

def compare(sdf, ddf, name, tol=1e-9):
    a, fa = norm(sdf); b, fb = norm(ddf)
    if list(a.columns) != list(b.columns):
        print(name, "COLUMNS DIFFER", list(a.columns), list(b.columns)); return False
    floats = sorted(set(fa) | set(fb))
    for c in floats:
        for d in (a, b):
            d[c] = pd.to_numeric(d[c], errors='coerce').astype('float64')
    keys = [c for c in a.columns if c not in floats]
    for d in (a, b):
        for c in keys: d[c] = d[c].astype(str)
    a = a.sort_values(keys + floats).reset_index(drop=True); b = b.sort_values(keys + floats).reset_index(drop=True)
    if len(a) != len(b):
        print(name, "ROWCOUNT", len(a), len(b)); 
        m = a[keys].merge(b[keys], how='outer', indicator=True); print(m[m._merge!='both'].head(10).to_string()); return False
    ok = (a[keys].values == b[keys].values).all(axis=1)
    for c in floats:
        x = a[c].to_numpy(); y = b[c].to_numpy()
        ok &= (np.isclose(x, y, rtol=tol, atol=tol) | (np.isnan(x) & np.isnan(y)))
    if ok.all():
        print(name, "OK", len(a)); return True
    print(name, "MISMATCH rows", (~ok).sum()); print(a[~ok].head(5).to_string()); print(b[~ok].head(5).to_string()); return False
