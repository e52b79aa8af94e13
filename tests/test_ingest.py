import math

import pandas as pd
import pytest

import brute
from ratingrift.plans import ingest_jobs
from ratingrift.sources import vendor as vendor_src
from ratingrift.sources.tables import Tables


def _eq(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and b == pytest.approx(a, rel=1e-12, abs=1e-12)
    return a == b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_ratings_match_brute_force(spark, which, request):
    root = request.getfixturevalue(which)
    exp = brute.latest_ratings(root)
    got = {r["ticker"]: r for r in ingest_jobs.latest_ratings(spark, root).collect()}
    assert set(got) == set(exp.index)
    for t, e in exp.iterrows():
        g = got[t]
        assert g["payload_id"] == e["payload_id"]
        for c in ["esg_total", "esg_env", "esg_soc", "esg_gov", "controversy", "esg_performance_label"]:
            ev = None if pd.isna(e[c]) else e[c]
            assert _eq(ev, g[c]), (t, c, ev, g[c])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_fundamentals_match_brute_force(spark, which, request):
    root = request.getfixturevalue(which)
    exp = brute.latest_fundamentals(root)
    got = {r["ticker"]: r for r in ingest_jobs.latest_fundamentals(spark, root).collect()}
    assert set(got) == set(exp.index)
    for t, e in exp.iterrows():
        assert got[t]["fetch_id"] == e["fetch_id"]
        for _, name, _ in brute.FKEYS:
            ev = None if pd.isna(e[name]) else e[name]
            assert _eq(float(ev) if isinstance(ev, (int, float)) and ev is not None else ev,
                       None if got[t][name] is None else float(got[t][name])), (t, name)


def test_universe_dedup_and_first_n(spark, odd):
    u = brute.universe(odd).sort_values(["list_pos", "security_id"])
    got = ingest_jobs.first_n_universe(spark, odd, 100).orderBy("position").collect()
    assert [r["ticker"] for r in got] == list(u.index[:100])
    assert [r["position"] for r in got] == list(range(1, 101))
    counts = {r["sector"]: r["firms"] for r in ingest_jobs.sector_counts(spark, odd).collect()}
    assert counts == u["sector"].dropna().value_counts().to_dict()


def test_missing_ratings(spark, odd):
    u = brute.universe(odd)
    rated = set(brute.read(odd, "rating_payloads")["ticker"].map(brute.norm_ticker))
    exp = sorted(t for t in u.index if t not in rated)
    got = sorted(r["ticker"] for r in ingest_jobs.missing_ratings(spark, odd).collect())
    assert got == exp


def test_returns_clean(spark, odd):
    r = brute.read(odd, "monthly_returns").copy()
    r["ticker"] = r["ticker"].map(brute.norm_ticker)
    r = r.sort_values(["ticker", "period", "as_of"]).groupby(["ticker", "period"]).tail(1)
    r = r[r["ret"].notna()]
    got = {(x["ticker"], x["period"]): x["ret"] for x in ingest_jobs.returns_clean(spark, odd).collect()}
    assert got == {(t, p): v for t, p, v in zip(r["ticker"], r["period"], r["ret"])}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_vendor_lines_match_csv_module(spark, which, request):
    root = request.getfixturevalue(which)
    exp = brute.vendor_lines(root)
    got = vendor_src.vendor_scores(Tables(spark, root).vendor_files).collect()
    assert len(got) == len(exp)
    e = {(r.file_id, r.line_no): r for r in exp.itertuples()}
    for g in got:
        x = e[(g["file_id"], g["line_no"])]
        assert g["ticker"] == x.ticker
        for c in ["esg_total", "esg_env", "esg_soc", "esg_gov"]:
            assert _eq(None if pd.isna(getattr(x, c)) else getattr(x, c), g[c])


def test_vendor_validation_counts(spark, odd):
    rep = {r["file_id"]: r for r in ingest_jobs.vendor_file_validation(spark, odd).collect()}
    vf = brute.read(odd, "vendor_files")
    for fid, g in vf.groupby("file_id"):
        body = g[g["line_no"] > 1]
        assert rep[fid]["data_lines"] == int((body["line"].str.strip() != "").sum())
    assert any(not r["accepted"] for r in rep.values()) or all(r["missing"] == [] for r in rep.values())


def test_universe_from_pages_matches_html_parser(spark, sf001):
    pages = brute.read(sf001, "listing_pages")
    got = ingest_jobs.universe_from_pages(spark, sf001).collect()
    by_page = {}
    for r in got:
        by_page.setdefault(r["page_id"], []).append(r)
    for _, p in pages.iterrows():
        rows = brute.page_rows(p["html"])
        mine = sorted(by_page.get(p["page_id"], []), key=lambda r: r["row_pos"])
        assert len(mine) == len(rows)
        for m, e in zip(mine, rows):
            assert m["ticker"] == e["Symbol"].replace(".", "-")
            assert m["company"] == e["Security"]
            assert m["sector"] == e["GICS Sector"]
            assert m["sub_industry"] == e["GICS Sub-Industry"]


def test_ingest_coverage_counts(spark, sf001):
    row = ingest_jobs.ingest_coverage(spark, sf001).first()
    u = set(brute.universe(sf001).index)
    rated = set(brute.read(sf001, "rating_payloads")["ticker"].map(brute.norm_ticker))
    assert row["requested"] == len(u)
    assert row["rated"] == len(u & rated)
    assert row["failed"] == len(u - rated)
    assert row["rated_unlisted"] == len(rated - u)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_provider_vendor_agreement_matches_pandas(spark, which, request):
    root = request.getfixturevalue(which)
    prov = brute.latest_ratings(root)[["esg_total"]].rename(columns={"esg_total": "p"})
    lines = brute.vendor_lines(root)
    uni = brute.universe(root)
    lines = lines[lines["ticker"].isin(uni.index)]
    lines = lines.sort_values(["delivered_at", "file_id", "line_no"]).groupby("ticker").tail(1)
    vend = lines.set_index("ticker")[["esg_total"]].rename(columns={"esg_total": "v"})
    both = prov.join(vend, how="inner").join(uni[["sector"]], how="left").dropna(subset=["p", "v"])
    got = {r["sector"]: r for r in ingest_jobs.provider_vendor_agreement(spark, root).collect()}
    groups = {s: g for s, g in both.dropna(subset=["sector"]).groupby("sector")}
    groups[ingest_jobs.ALL_SECTORS] = both
    assert set(got) == set(groups)
    for s, g in groups.items():
        r = got[s]
        assert r["n"] == len(g)
        assert r["mean_diff"] == pytest.approx((g["p"] - g["v"]).mean(), rel=1e-9, abs=1e-9)
        assert r["mean_abs_diff"] == pytest.approx((g["p"] - g["v"]).abs().mean(), rel=1e-9, abs=1e-9)
        if len(g) >= 3 and g["p"].nunique() > 1 and g["v"].nunique() > 1:
            assert r["pearson"] == pytest.approx(g["p"].corr(g["v"]), rel=1e-9, abs=1e-9)
            assert r["spearman"] == pytest.approx(g["p"].rank().corr(g["v"].rank()), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rating_drift_matches_pandas(spark, which, request):
    root = request.getfixturevalue(which)
    p = brute.read(root, "rating_payloads").copy()
    p["tn"] = p["ticker"].map(brute.norm_ticker)
    tot = p[p["attribute"] == "totalEsg"].groupby("payload_id")["value"].max().map(brute.num)
    head = p.groupby("payload_id").agg(ticker=("tn", "max"), fetched_at=("fetched_at", "max"))
    head["total"] = tot
    head = head.dropna(subset=["ticker", "total"]).reset_index().sort_values(["ticker", "fetched_at", "payload_id"])
    got = {r["ticker"]: r for r in ingest_jobs.rating_drift(spark, root).collect()}
    assert set(got) == set(head["ticker"])
    for t, g in head.groupby("ticker"):
        r = got[t]
        assert r["responses"] == len(g)
        assert r["first_total"] == pytest.approx(g["total"].iloc[0])
        assert r["latest_total"] == pytest.approx(g["total"].iloc[-1])
        assert r["drift"] == pytest.approx(g["total"].iloc[-1] - g["total"].iloc[0], abs=1e-12)
        span = (g["fetched_at"].iloc[-1] - g["fetched_at"].iloc[0]).total_seconds() / 86400
        assert r["days"] == pytest.approx(span, abs=1e-6)
