"""Straightforward pandas / NumPy versions of the study's computations.

They follow the written definitions row by row, with no shared code from the
package, and serve as the expected values in the tests.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re

import numpy as np
import pandas as pd

DEC = re.compile(r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
WS = re.compile(r"^\s+|\s+$")


def strip(s):
    return None if s is None or (isinstance(s, float) and math.isnan(s)) else WS.sub("", str(s))


def norm_ticker(t):
    t = strip(t)
    return None if t is None else t.upper().replace(".", "-")


def num(v):
    t = strip(v)
    if t is None or not DEC.match(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def read(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def universe(root):
    c = read(root, "constituents").copy()
    c["ticker"] = c["ticker"].map(norm_ticker)
    c = c.sort_values(["ticker", "list_pos", "security_id"]).drop_duplicates("ticker", keep="first")
    return c.set_index("ticker")


RKEYS = {"totalEsg": "esg_total", "environmentScore": "esg_env", "socialScore": "esg_soc",
         "governanceScore": "esg_gov", "highestControversy": "controversy",
         "esgPerformance": "esg_performance_label"}


def latest_ratings(root):
    p = read(root, "rating_payloads").copy()
    p["tn"] = p["ticker"].map(norm_ticker)
    head = p.groupby("payload_id").agg(ticker=("tn", "max"), fetched_at=("fetched_at", "max")).reset_index()
    head = head.sort_values(["ticker", "fetched_at", "payload_id"])
    win = head.groupby("ticker").tail(1).set_index("payload_id")
    out = []
    rows = p[p["payload_id"].isin(win.index)]
    by = {pid: g for pid, g in rows.groupby("payload_id")}
    for pid, h in win.iterrows():
        g = by[pid]
        vals = {}
        for key, name in RKEYS.items():
            v = g.loc[g["attribute"] == key, "value"]
            vals[name] = v.iloc[0] if len(v) else None
        rec = {"ticker": h["ticker"], "payload_id": pid, "fetched_at": h["fetched_at"]}
        for name in ["esg_total", "esg_env", "esg_soc", "esg_gov"]:
            rec[name] = num(vals[name])
        c = num(vals["controversy"])
        rec["controversy"] = None if c is None else int(c)
        rec["esg_performance_label"] = strip(vals["esg_performance_label"])
        out.append(rec)
    return pd.DataFrame(out).set_index("ticker")


FKEYS = [("marketCap", "market_cap", "i"), ("totalRevenue", "revenue", "i"), ("netIncomeToCommon", "net_income", "i"),
         ("totalAssets", "total_assets", "f"), ("totalDebt", "total_debt", "i"), ("ebitda", "ebitda", "f"),
         ("returnOnEquity", "roe", "f"), ("returnOnAssets", "roa", "f"), ("profitMargins", "profit_margin", "f"),
         ("debtToEquity", "debt_equity", "f"), ("currentRatio", "current_ratio", "f"), ("beta", "beta", "f"),
         ("trailingPE", "pe_ratio", "f"), ("priceToBook", "pb_ratio", "f"), ("fullTimeEmployees", "employees", "i")]


def _json_obj(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def latest_fundamentals(root):
    f = read(root, "fundamental_payloads").copy()
    recs = []
    for _, r in f.iterrows():
        if r["http_status"] != 200:
            continue
        obj = _json_obj(r["body"])
        if obj is None:
            continue
        rec = {"ticker": norm_ticker(r["ticker"]), "fetch_id": r["fetch_id"], "fetched_at": r["fetched_at"]}
        for key, name, kind in FKEYS:
            v = obj.get(key)
            x = None
            if isinstance(v, bool):
                x = None
            elif isinstance(v, (int, float)):
                x = float(v) if math.isfinite(float(v)) else None
            elif isinstance(v, str):
                x = num(v)
            if x is not None and kind == "i":
                x = int(x)
            rec[name] = x
        recs.append(rec)
    df = pd.DataFrame(recs).sort_values(["ticker", "fetched_at", "fetch_id"])
    return df.groupby("ticker").tail(1).set_index("ticker")


MASTER = ["esg_total", "esg_env", "esg_soc", "esg_gov", "controversy", "sector", "company", "market_cap",
          "revenue", "net_income", "total_assets", "total_debt", "ebitda", "roe", "roa", "profit_margin",
          "debt_equity", "current_ratio", "beta", "pe_ratio", "pb_ratio", "employees", "log_market_cap", "leverage"]


def master(root):
    r = latest_ratings(root)
    r = r[r["esg_total"].notna()]
    f = latest_fundamentals(root)
    m = r.join(f.drop(columns=["fetched_at"]), how="inner", rsuffix="_f")
    u = universe(root)
    return derived(m.join(u[["sector", "company"]], how="left"))


def unrated(root):
    m = universe(root)[["sector", "company"]].join(latest_fundamentals(root).drop(columns=["fetched_at"]), how="inner")
    m = m.join(latest_ratings(root).drop(columns=["fetched_at"]), how="left", rsuffix="_r")
    return derived(m[m["esg_total"].isna()].copy())


def derived(m):
    pm = m["profit_margin"].astype(float)
    m["profit_margin"] = pm.clip(-1, 1)
    mc = m["market_cap"].astype(float)
    m["log_market_cap"] = np.log(mc.clip(lower=1))
    m["leverage"] = m["total_debt"].astype(float) / m["total_assets"].astype(float).clip(lower=1)
    return m[MASTER].sort_index()


def median0(s):
    s = pd.Series(s, dtype=float).dropna()
    return float(s.median()) if len(s) else 0.0


def baseline(m):
    feats = ["log_market_cap", "leverage", "roa", "profit_margin", "beta"]
    X = pd.DataFrame({c: m[c].astype(float).fillna(median0(m[c])) for c in feats}, index=m.index)
    kept = [c for c in feats if X[c].nunique() > 1] or feats[:1]
    sectors = sorted(m["sector"].dropna().unique())
    D = pd.DataFrame({f"sec_{s}": (m["sector"] == s).astype(float) for s in sectors[1:]}, index=m.index)
    Z = pd.concat([X[kept], D], axis=1).to_numpy(float)
    n, p = Z.shape
    y = m["esg_total"].to_numpy(float)
    if n < max(15, p + 3) or p < 1:
        return pd.Series(np.nan, index=m.index), (n, p, kept)
    mu, sd = Z.mean(0), Z.std(0)
    sd[sd == 0] = 1.0
    Zs = (Z - mu) / sd
    b = np.linalg.solve(Zs.T @ Zs + np.eye(p), Zs.T @ (y - y.mean()))
    return pd.Series(y.mean() + Zs @ b, index=m.index), (n, p, kept)


def uniform(tag, key):
    h = int(hashlib.md5(f"{tag}:{key}".encode()).hexdigest()[:13], 16)
    return (h + 0.5) / 2.0 ** 52


MODEL = ["log_market_cap", "revenue", "net_income", "total_debt", "ebitda", "roe", "roa", "profit_margin",
         "debt_equity", "current_ratio", "beta", "pe_ratio", "pb_ratio", "employees", "controversy"]


def design(m):
    X = pd.DataFrame({c: m[c].astype(float).fillna(median0(m[c])) for c in MODEL}, index=m.index)
    sectors = sorted(m["sector"].dropna().unique())
    for s in sectors[1:]:
        X[f"sec_{s}"] = (m["sector"] == s).astype(float)
    fold = np.array([math.floor(5 * uniform("fold", t)) for t in m.index])
    inner = np.array([math.floor(5 * uniform("inner", t)) for t in m.index])
    return X, m["esg_total"].to_numpy(float), fold, inner


ALPHAS = [10.0 ** (-3 + k / 4) for k in range(25)]


def ridge_fit(Z, y, a):
    mz, my = Z.mean(0), y.mean()
    Zc, yc = Z - mz, y - my
    b = np.linalg.solve(Zc.T @ Zc + a * np.eye(Z.shape[1]), Zc.T @ yc)
    return my - mz @ b, b


def r2(y, p):
    sst = ((y - y.mean()) ** 2).sum()
    sse = ((y - p) ** 2).sum()
    if sst <= 0:
        return 1.0 if sse <= 1e-12 else 0.0
    return 1 - sse / sst


def nested_cv(X, y, fold, inner):
    """Returns per-row predictions and per-fold (alpha, score)."""
    X = np.asarray(X, float)
    pred = np.full(len(y), np.nan)
    info = {}
    for f in sorted(set(fold)):
        tr, te = fold != f, fold == f
        mu, sd = X[tr].mean(0), X[tr].std(0)
        sd[sd == 0] = 1.0
        Z = (X - mu) / sd
        scores = []
        for a in ALPHAS:
            rs = []
            for j in sorted(set(inner[tr])):
                fit = tr & (inner != j)
                ho = tr & (inner == j)
                c, b = ridge_fit(Z[fit], y[fit], a)
                rs.append(r2(y[ho], c + Z[ho] @ b))
            scores.append(np.mean(rs))
        best = int(np.argmax(scores))
        c, b = ridge_fit(Z[tr], y[tr], ALPHAS[best])
        pred[te] = c + Z[te] @ b
        info[f] = (ALPHAS[best], scores[best], int(tr.sum()), int(te.sum()))
    return pred, info


def interp_quantile(vals, q):
    v = np.sort(np.asarray([x for x in vals if x is not None and not np.isnan(x)], float))
    if len(v) == 0:
        return None
    return float(np.quantile(v, q))


def hc1(X, y):
    X = np.column_stack([np.ones(len(y)), X])
    xtx_inv = np.linalg.pinv(X.T @ X)
    b = xtx_inv @ X.T @ y
    e = y - X @ b
    n, k = X.shape
    meat = (X * (e ** 2)[:, None]).T @ X
    V = n / (n - k) * xtx_inv @ meat @ xtx_inv
    return b, np.sqrt(np.diag(V)), e, V, X


def tilt(scores, gamma=0.5):
    s = np.asarray(scores, float)
    n = len(s)
    if np.isnan(s).any() or s.std() == 0:
        return np.full(n, 1 / n)
    z = (s - s.mean()) / s.std()
    raw = np.maximum(0, 1 / n + gamma * z / n)
    return raw / raw.sum()


def vendor_lines(root):
    """Per accepted line: (file_id, line_no, ticker, scores...) following the written rules."""
    vf = read(root, "vendor_files").sort_values(["file_id", "line_no"])
    out = []
    for fid, g in vf.groupby("file_id"):
        lines = dict(zip(g["line_no"], g["line"]))
        if 1 not in lines:
            continue
        head = [h.strip().lower() for h in next(csv.reader(io.StringIO(lines[1])))]
        key = next((k for k in ["ticker", "symbol", "tic"] if k in head), None)
        if key is None or any(c not in head for c in ["esg_total", "esg_env", "esg_soc", "esg_gov"]):
            continue
        for ln in sorted(lines):
            if ln == 1 or lines[ln].strip() == "":
                continue
            fields = next(csv.reader(io.StringIO(lines[ln])))
            if len(fields) != len(head):
                continue
            rec = dict(zip(head, fields))
            c = num(rec.get("controversy")) if "controversy" in head else None
            out.append({"file_id": fid, "line_no": ln, "ticker": norm_ticker(rec[key]),
                        "delivered_at": g["delivered_at"].iloc[0],
                        **{s: num(rec[s]) for s in ["esg_total", "esg_env", "esg_soc", "esg_gov"]},
                        "controversy": None if c is None else int(c)})
    return pd.DataFrame(out)


def page_rows(page_html):
    """First table's rows via Python's HTML parser: list of dicts header -> text."""
    from html.parser import HTMLParser

    class P(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.tables = 0
            self.in_table = False
            self.done = False
            self.rows, self.cur, self.cell, self.kinds = [], None, None, []

        def handle_starttag(self, tag, attrs):
            if self.done:
                return
            if tag == "table":
                self.tables += 1
                self.in_table = self.tables == 1
            elif self.in_table and tag == "tr":
                self.cur, self.kind = [], None
            elif self.in_table and tag in ("td", "th"):
                self.cell, self.kind = [], tag
            elif self.in_table and tag == "br" and self.cell is not None:
                self.cell.append(" ")

        def handle_endtag(self, tag):
            if self.done:
                return
            if tag == "table" and self.in_table:
                self.in_table, self.done = False, True
            elif self.in_table and tag in ("td", "th") and self.cell is not None:
                self.cur.append("".join(self.cell).strip())
                self.cell = None
            elif self.in_table and tag == "tr" and self.cur is not None:
                self.rows.append((self.kind, self.cur))
                self.cur = None

        def handle_data(self, data):
            if self.cell is not None:
                self.cell.append(data)

    p = P()
    p.feed(page_html)
    heads = next((c for k, c in p.rows if k == "th"), [])
    return [dict(zip(heads, c)) for k, c in p.rows if k == "td"]
