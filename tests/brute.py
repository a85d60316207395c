"""Brute-force versions of the main loaders in plain Python, row by row.

They read the same Parquet files with pyarrow and follow the table semantics
directly (dicts and loops, no Spark), so a planning mistake in the Spark jobs
shows up as a difference.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from tickerforge.sources.templates import fold

WS = " \t\n\r\x0b\x0c"


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def tick(s):
    return s.strip(WS).upper() if s is not None else None


def nan_none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def templates(folder):
    out = {}
    for r in load(folder, "statement_templates"):
        out.setdefault(r["statement"], {})[r["position"]] = r
    return {k: [v[p] for p in sorted(v)] for k, v in out.items()}


def universe(folder):
    members = {(m["snapshot"], tick(m["symbol"])) for m in load(folder, "exchange_members")
               if tick(m["exchange"]) in ("HOSE", "HNX")}
    best = {}
    seen = set()
    for r in load(folder, "listing"):
        key = tuple(sorted(r.items(), key=lambda kv: kv[0]))
        if key in seen:
            continue
        seen.add(key)
        t = tick(r["symbol"])
        if r["com_type_code"] in ("CK", "NH", "BH") or (r["snapshot"], t) not in members:
            continue
        order = (-r["snapshot"].toordinal(), r["organ_name"] is not None, r["organ_name"] or "",
                 r["icb_name3"] is not None, r["icb_name3"] or "")
        if t not in best or order < best[t][0]:
            best[t] = (order, r["organ_name"], r["icb_name3"])
    return {t: (v[1], v[2]) for t, v in best.items()}


def parse_json_array(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, list) else None


def parse_values(v):
    if isinstance(v, list):
        return v
    if not isinstance(v, str):
        return None
    t = re.sub(r"\bNone\b", "null", v)
    t = re.sub(r"\bnan\b", "NaN", t).replace("'", '"')
    out = parse_json_array(t)
    return out


def latest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        o = (r["fetched_at"], r["request_id"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return {k: v[1] for k, v in best.items()}


def _cells(items, repeated=()):
    counts = {}
    cells, years = {}, set()
    for it in items:
        if not isinstance(it, dict):
            continue
        label = (it.get("name") or "").strip(WS)
        if label in repeated:
            k = counts.get(label, 0)
            counts[label] = k + 1
            label = f"{label}_{k}"
        vals = parse_values(it.get("values")) or []
        for e in vals:
            if not isinstance(e, dict) or e.get("year") is None:
                continue
            years.add(e["year"])
            cells.setdefault((e["year"], label), [])
            v = nan_none(e.get("value"))
            if v is not None:
                cells[(e["year"], label)].append(float(v))
    return cells, years


def _mean(xs):
    return sum(xs) / len(xs) if xs else None


def balance_sheet(folder):
    U = universe(folder)
    lines = templates(folder)["balance"]
    repeated = sorted({re.match(r"^(.*)_[0-9]+$", ln["label"].strip()).group(1)
                       for ln in lines if re.match(r"^(.*)_[0-9]+$", ln["label"].strip())})
    replies = [r for r in load(folder, "report_payloads")
               if r["report_type"] == 1 and tick(r["ticker"]) in U and (parse_json_array(r["data"]) or [])]
    out = []
    for t, r in latest(replies, lambda r: tick(r["ticker"])).items():
        cells, _ = _cells(parse_json_array(r["data"]), repeated)
        by_label = {ln["label"].strip(): ln for ln in lines}
        years = sorted({y for (y, lab), vs in cells.items() if lab in by_label and vs})
        for y in years:
            for ln in lines:
                out.append((t, "balance", y, ln["item"], ln["position"], _mean(cells.get((y, ln["label"].strip()), []))))
    return out


def cash_flow(folder, method):
    U = universe(folder)
    tp = templates(folder)
    direct_marker = tp["cash_flow_direct"][1]["label"].strip()
    indirect_marker = tp["cash_flow_indirect"][1]["label"].strip()
    rows = [r for r in load(folder, "report_payloads")
            if r["report_type"] in (3, 4) and tick(r["ticker"]) in U and (parse_json_array(r["data"]) or [])]
    best = {}
    for r in rows:
        t = tick(r["ticker"])
        o = (r["report_type"] == 4, r["fetched_at"], r["request_id"])
        if t not in best or o > best[t][0]:
            best[t] = (o, r)
    statement = f"cash_flow_{method}"
    lines = tp[statement]
    lookup = {}
    for ln in lines:
        for text in [ln["label"], *(ln["aliases"] or [])]:
            lookup.setdefault(text.strip(), ln["item"])
    out = []
    for t, (_, r) in best.items():
        items = parse_json_array(r["data"])
        labels = {(it.get("name") or "").strip(WS) for it in items if isinstance(it, dict)}
        m = "direct" if direct_marker in labels else "indirect" if indirect_marker in labels else "unknown"
        if m != method:
            continue
        cells, years = _cells(items)
        per_item = {}
        for (y, lab), vs in cells.items():
            if lab in lookup:
                per_item.setdefault((y, lookup[lab]), []).extend(vs)
        for y in sorted(years):
            for ln in lines:
                out.append((t, statement, y, ln["item"], ln["position"], _mean(per_item.get((y, ln["item"]), []))))
    return out


def income_statement(folder):
    U = universe(folder)
    lines = templates(folder)["income"]
    rows = [r for r in load(folder, "vendor_income") if tick(r["cp"]) in U and 2019 <= r["nam"] <= 2024]
    best = {}
    for r in rows:
        k = (tick(r["cp"]), r["nam"])
        if k not in best or (r["fetched_at"], r["cp"]) > (best[k]["fetched_at"], best[k]["cp"]):
            best[k] = r
    cols = list(rows[0].keys()) if rows else []
    supply = {}
    for ln in lines:
        names = [fold(x) for x in [ln["label"], *(ln["aliases"] or [])]]
        for c in cols:
            if c in names:
                supply.setdefault(ln["item"], c)
                break
    out = []
    for (t, y), r in best.items():
        for ln in lines:
            c = supply.get(ln["item"])
            out.append((t, "income", y, ln["item"], ln["position"], nan_none(r[c]) if c else None))
    return out


def _half_away(x):
    if x is None:
        return None
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


def price_backfill(folder, start=dt.date(2020, 1, 1)):
    U = universe(folder)
    quotes = [r for r in load(folder, "quote_payloads") if tick(r["ticker"]) in U]
    table = {}
    for t, r in latest(quotes, lambda r: tick(r["ticker"])).items():
        bars = parse_json_array(r["data"])
        if bars is None:
            continue
        for b in bars:
            d = dt.date.fromisoformat(b["date"][:10])
            if d < start or (t, d) in table:
                continue
            table[(t, d)] = [b.get("priceOpen"), b.get("priceHigh"), b.get("priceLow"), b.get("priceClose"),
                             _half_away(b.get("totalVolume"))]
    return table


def price_catchup(folder, as_of=dt.date(2026, 1, 6)):
    U = universe(folder)
    table = price_backfill(folder)
    if not table:
        return table
    lo = max(d for _, d in table)
    if lo >= as_of:
        return table
    win = {}
    for u in load(folder, "price_updates"):
        t = tick(u["ticker"])
        d = dt.date.fromisoformat(u["date"][:10])
        if t not in U or not (lo <= d <= as_of):
            continue
        o = (u["received_at"], u["request_id"], u["pos"])
        if (t, d) not in win or o > win[(t, d)][0]:
            win[(t, d)] = (o, u)
    for k, (_, u) in win.items():
        vol = _half_away(u["volume"])
        if k in table:
            old = table[k]
            table[k] = [u["priceOpen"], u["priceHigh"], old[2], u["priceClose"], vol]
        else:
            table[k] = [u["priceOpen"], u["priceHigh"], u["priceLow"], u["priceClose"], vol]
    return table


def quarterly_reports(folder, as_of=dt.date(2026, 1, 6)):
    U = universe(folder)
    rows = []
    for r in load(folder, "quarter_payloads"):
        t = tick(r["ticker"])
        if t not in U:
            continue
        arr = parse_json_array(r["data"])
        if arr is not None and len(arr) == 0:
            continue
        if not (2019 <= r["year"] <= as_of.year and 1 <= r["quarter"] <= 4):
            continue
        rows.append(r)
    best = latest(rows, lambda r: (tick(r["ticker"]), r["year"], r["quarter"]))
    return {k: r["data"] for k, r in best.items()}


# Ratios --------------------------------------------------------------------

INF = float("inf")


def _fd(n, d):
    if n is None or d is None:
        return None
    if d == 0:
        return INF if n > 0 else -INF if n < 0 else None
    v = n / d
    return None if math.isnan(v) else v


def _r(x, k):
    import numpy as np
    if x is None or math.isinf(x):
        return x
    v = float(np.round(x, k))
    return None if math.isnan(v) else v


def _z(x):
    return 0.0 if x is None or (isinstance(x, float) and math.isnan(x)) else x


def _sub(a, b):
    if a is None or b is None:
        return None
    v = a - b
    return None if math.isnan(v) else v


def _mul(a, b):
    if a is None or b is None:
        return None
    v = a * b
    return None if math.isnan(v) else v


VENDOR = [("ev_ebitda", False), ("gross_margin", True), ("net_margin", True), ("current_ratio", False),
          ("days_sales_outstanding", False), ("days_inventory_outstanding", False),
          ("inventory_turnover", False), ("total_asset_turnover", False), ("debt_to_equity_ratio", True)]


def ratios(folder):
    U = universe(folder)
    tp = templates(folder)
    folded = {fold(ln["label"]): ln["item"] for ln in tp["vendor_ratio"] if ln["item"]}
    vr = [r for r in load(folder, "vendor_ratios") if tick(r["cp"]) in U and r["nam"] >= 2019]
    vend = {}
    for r in vr:
        k = (tick(r["cp"]), r["nam"])
        if k not in vend or (r["fetched_at"], r["cp"]) > (vend[k]["fetched_at"], vend[k]["cp"]):
            vend[k] = r
    vals = {}
    for k, r in vend.items():
        vals[k] = {item: None for item, _ in VENDOR}
        for c, item in folded.items():
            if c in r:
                vals[k][item] = nan_none(r[c])

    def by_year(rows):
        out = {}
        for t, _, y, item, _, v in rows:
            out.setdefault(t, {}).setdefault(y, {})[item] = v
        return out

    bal = by_year(balance_sheet(folder))
    inc = by_year(income_statement(folder))
    cf = by_year(cash_flow(folder, "indirect") + cash_flow(folder, "direct"))
    prices = price_catchup(folder)
    closes = {}
    last_year = {}
    for (t, d), bar in prices.items():
        last_year[t] = max(last_year.get(t, 0), d.year)
        if bar[3] is not None:
            k = (t, d.year)
            if k not in closes or d > closes[k][0]:
                closes[k] = (d, bar[3])
    yec = {k: v[1] * 1000 for k, v in closes.items() if k[1] < last_year[k[0]]}

    def prev_avg(t, y, item):
        years = sorted(bal.get(t, {}))
        if y not in years or years.index(y) == 0:
            return None
        p = bal[t][years[years.index(y) - 1]].get(item)
        x = bal[t][y].get(item)
        return None if p is None or x is None else (p + x) / 2

    def growth(t, y, item):
        years = sorted(inc.get(t, {}))
        if y not in years:
            return None
        filled, out = None, {}
        prev = None
        for yy in years:
            x = inc[t][yy].get(item)
            cur = x if x is not None else filled
            g = _fd(cur, prev)
            out[yy] = _z(None if g is None else g - 1)
            prev = cur
            filled = cur
        return out[y]

    has_dio = {}
    for (t, y), v in vals.items():
        has_dio[t] = has_dio.get(t, False) or v["days_inventory_outstanding"] is not None
    res = {}
    for (t, y), v in vals.items():
        b = bal.get(t, {}).get(y, {})
        i = inc.get(t, {}).get(y, {})
        c = cf.get(t, {}).get(y, {})
        present = y in bal.get(t, {}) or y in inc.get(t, {})
        zin = (lambda x: _z(x)) if present else (lambda x: None)
        cap = b.get("capital")
        shares = None if cap is None else cap / 10000.0
        mcap = _mul(yec.get((t, y)), shares)
        ebit = _sub(i.get("pretax"), i.get("interest"))
        t_ = _fd(i.get("cogs"), prev_avg(t, y, "payables"))
        t_ = None if t_ is None else -t_
        dpo = _r(_fd(365.0, t_), 2)
        debt = None
        parts = [b.get(k) for k in ("st_debt", "due_debt", "lt_debt", "convertibles")]
        if all(p is not None for p in parts):
            debt = sum(parts)
        aa, acl = prev_avg(t, y, "assets"), prev_avg(t, y, "cur_liab")
        out = {
            "eps": _r(_fd(i.get("parent_income"), shares), 2),
            "bvps": _r(_fd(b.get("equity"), shares), 2),
            "pe": _r(_fd(mcap, i.get("parent_income")), 2),
            "pb": _r(_fd(mcap, b.get("equity")), 2),
            "ps": _r(_fd(mcap, i.get("revenue")), 2),
            "ebit_margin": _r(_mul(_fd(ebit, i.get("revenue")), 100.0), 2),
            "roaa": _mul(zin(_r(_fd(i.get("net_income"), aa), 4)), 100.0),
            "roea": _mul(zin(_r(_fd(i.get("parent_income"), prev_avg(t, y, "total_equity")), 4)), 100.0),
            "roce": _mul(zin(_r(_fd(ebit, _sub(aa, acl)), 4)), 100.0),
            "revenue_growth": _r(_mul(growth(t, y, "revenue"), 100.0), 2),
            "net_income_growth": _r(_mul(growth(t, y, "parent_income"), 100.0), 2),
            "quick_ratio": _r(_fd(_sub(b.get("cur_assets"), b.get("inventory")), b.get("cur_liab")), 2),
            "interest_coverage_ratio": _r(_fd(ebit, None if i.get("interest") is None else -i.get("interest")), 2),
            "payable_turnover": zin(_r(t_, 2)),
            "days_payable_outstanding": zin(dpo),
            "cash_conversion_cycle": (_r(_z(_sub(None if v["days_inventory_outstanding"] is None or
                                                   v["days_sales_outstanding"] is None else
                                                   v["days_inventory_outstanding"] + v["days_sales_outstanding"],
                                                   dpo)), 0) if has_dio[t] else None),
            "debt_to_assets_ratio": _r(_mul(_fd(debt, b.get("assets")), 100.0), 2),
            "operating_cash_flow_to_revenue_ratio": _r(_mul(_r(_fd(c.get("cfo"), i.get("revenue")), 4), 100.0), 2),
            "operating_cash_flow_to_total_assets_ratio": _r(_mul(_r(_fd(c.get("cfo"), b.get("assets")), 4), 100.0), 2),
            "operating_cash_flow_to_equity_ratio": _r(_mul(_r(_fd(c.get("cfo"), b.get("equity")), 4), 100.0), 2),
            "operating_cash_flow_per_share": _r(_fd(c.get("cfo"), shares), 2),
        }
        for item, pct in VENDOR:
            out[item] = _r(_mul(v[item], 100.0) if pct else v[item], 2)
        res[(t, y)] = out
    return res


# Reports ---------------------------------------------------------------------

def year_end_close(folder):
    table = price_catchup(folder)
    last_year, closes = {}, {}
    for (t, d), bar in table.items():
        last_year[t] = max(last_year.get(t, 0), d.year)
        if bar[3] is not None and ((t, d.year) not in closes or d > closes[(t, d.year)][0]):
            closes[(t, d.year)] = (d, bar[3])
    return {k: v[1] * 1000.0 for k, v in closes.items() if k[1] < last_year[k[0]]}


def price_gap_report(folder):
    table = price_catchup(folder)
    days = sorted({d for _, d in table})
    per = {}
    for t, d in table:
        per.setdefault(t, set()).add(d)
    out = {}
    for t, ds in per.items():
        lo, hi = min(ds), max(ds)
        missing = [d for d in days if lo < d < hi and d not in ds]
        if missing:
            out[t] = (len(missing), missing[0])
    return out


def upsert_prices_today(folder, day=dt.date(2025, 12, 31)):
    U = universe(folder)
    table = price_backfill(folder)
    best = {}
    for u in load(folder, "price_updates"):
        t = tick(u["ticker"])
        if t not in U or dt.date.fromisoformat(u["date"][:10]) != day:
            continue
        o = (u["received_at"], u["request_id"], -u["pos"])
        if t not in best or o > best[t][0]:
            best[t] = (o, u)
    for t, (_, u) in best.items():
        vol = _half_away(u["volume"])
        if (t, day) in table:
            old = table[(t, day)]
            table[(t, day)] = [old[0], old[1], old[2], u["priceClose"], vol]
        else:
            table[(t, day)] = [u["priceOpen"], u["priceHigh"], u["priceLow"], u["priceClose"], vol]
    return table


def missing_quarters(folder):
    U = universe(folder)
    covered = set()
    for r in load(folder, "quarter_payloads"):
        arr = parse_json_array(r["data"])
        if arr:
            covered.add((tick(r["ticker"]), r["year"], r["quarter"]))
    return {(t, y, q) for t in U for y in range(2020, 2026) for q in range(1, 5)} - covered


def listing_snapshot_changes(folder):
    rows = {}
    for r in load(folder, "listing"):
        k = (r["snapshot"], tick(r["symbol"]))
        cand = (r["organ_name"] is None, r["organ_name"] or "", r["icb_code3"] is None, r["icb_code3"] or "",
                r["organ_name"], r["icb_code3"])
        if k not in rows or cand < rows[k]:
            rows[k] = cand
    snaps = sorted({s for s, _ in rows})
    out = set()
    for prev, cur in zip(snaps, snaps[1:]):
        tp = {t: v for (s, t), v in rows.items() if s == prev}
        tc = {t: v for (s, t), v in rows.items() if s == cur}
        for t in set(tp) | set(tc):
            if t not in tp:
                out.add((cur, t, "added", None, None))
            elif t not in tc:
                out.add((cur, t, "dropped", None, None))
            else:
                if tp[t][4] != tc[t][4]:
                    out.add((cur, t, "renamed", tp[t][4], tc[t][4]))
                if tp[t][5] != tc[t][5]:
                    out.add((cur, t, "reclassified", tp[t][5], tc[t][5]))
    return out


def restated_statement_lines(folder):
    replies = {}
    for r in load(folder, "report_payloads"):
        if r["report_type"] != 1 or not (parse_json_array(r["data"]) or []):
            continue
        replies.setdefault(tick(r["ticker"]), {})[r["request_id"]] = r
    out = {}
    for t, rs in replies.items():
        ordered = sorted(rs.values(), key=lambda r: (r["fetched_at"], r["request_id"]))
        if len(ordered) < 2:
            continue
        old, _ = _cells(parse_json_array(ordered[-2]["data"]))
        new, _ = _cells(parse_json_array(ordered[-1]["data"]))
        for k in set(old) & set(new):
            a, b = _mean(old[k]), _mean(new[k])
            if a != b:
                out[(t, k[0], k[1])] = (a, b)
    return out
