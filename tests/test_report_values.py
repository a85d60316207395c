"""Values of the report, parsing and upkeep queries, against plain Python over the same tables."""

import datetime as dt
import json
import math
import os
from collections import Counter
from functools import lru_cache
from statistics import fmean, median

import pytest

import brute
import brute_valuation as bv
from brute import load, nan_none, tick
from tickerforge.plans import maintenance, prices, quarterly, ratios, statements


def quotes(folder):
    return {r["request_id"]: r for r in load(folder, "quote_payloads")}.values()


@lru_cache
def polled(folder):
    counts = Counter(tick(r["ticker"]) for r in load(folder, "price_updates"))
    return min(counts, key=lambda t: (-counts[t], t))


def real(value):
    """JSON writes whole numbers without a point; columns of doubles don't tell."""
    return None if nan_none(value) is None else float(value)


def day(text):
    return dt.date.fromisoformat(text[:10])


def flatten_quotes(folder):
    fields = ("priceOpen", "priceHigh", "priceLow", "priceClose", "totalVolume", "volume")
    return [(r["request_id"], i, tick(r["ticker"]), day(b["date"]), *[real(b.get(f)) for f in fields])
            for r in quotes(folder) for i, b in enumerate(brute.parse_json_array(r["data"]) or [])]


def latest_price_date(folder):
    return [(max(d for _, d in brute.price_backfill(folder)),)]


def price_history(folder):
    return [(*k, *map(real, v[:4]), v[4]) for k, v in bv.catchup(folder).items() if dt.date(2019, 1, 1) <= k[1] <= bv.AS_OF]


def latest_prices(folder):
    rows = [(d, real(bar[0])) for (t, d), bar in bv.catchup(folder).items() if t == polled(folder)]
    return sorted(rows, reverse=True)[:2000]


def quote_preview(folder):
    mine = [r for r in quotes(folder) if tick(r["ticker"]) == polled(folder) and brute.parse_json_array(r["data"]) is not None]
    bars = brute.parse_json_array(max(mine, key=lambda r: (r["fetched_at"], r["request_id"]))["data"])[:5]
    return [(i, day(b["date"]).strftime("%d/%m/%Y"), b["priceClose"], f"{brute._half_away(b['totalVolume']):,}".rjust(12)) for i, b in enumerate(bars)]


def market_cap_by_year(folder):
    capital = {(t, y): v for t, _, y, item, _, v in bv.balance(folder) if item == "capital" and v is not None}
    return [(*k, capital[k] / 10000, close * capital[k] / 10000) for k, close in brute.year_end_close(folder).items() if k in capital]


def routed(folder):
    templates, best = brute.templates(folder), {}
    markers = {name: templates[f"cash_flow_{name}"][1]["label"].strip() for name in ("direct", "indirect")}
    for r in load(folder, "report_payloads"):
        if r["report_type"] in (3, 4) and tick(r["ticker"]) in bv.universe(folder) and brute.parse_json_array(r["data"]):
            order = (r["report_type"], r["fetched_at"], r["request_id"])
            if order > best.get(tick(r["ticker"]), ((0,),))[0]:
                best[tick(r["ticker"])] = order, r
    for t, (_, r) in best.items():
        labels = {(it.get("name") or "").strip(brute.WS) for it in brute.parse_json_array(r["data"]) if isinstance(it, dict)}
        yield t, r["report_type"], next((m for m, label in markers.items() if label in labels), "unknown"), r["request_id"]


def cash_flow_routing(folder):
    return list(routed(folder))


def cash_flow_unknown(folder):
    return [(t, request, kind) for t, kind, method, request in routed(folder) if method == "unknown"]


def income_statement_wide(folder):
    out = {}
    for t, _, y, item, _, value in brute.income_statement(folder):
        out.setdefault((t, y), {})[item] = value
    items = [ln["item"] for ln in brute.templates(folder)["income"] if ln["item"]]
    return [(*k, *[v[i] for i in items]) for k, v in out.items()]


def parse_report_payloads(folder):
    out = []
    for r in {r["request_id"]: r for r in load(folder, "report_payloads")}.values():
        for i, it in enumerate(brute.parse_json_array(r["data"]) or []):
            head = (r["request_id"], tick(r["ticker"]), r["report_type"], i)
            values = brute.parse_values(it.get("values")) or []
            out += [(*head, k, it["name"], v["year"], real(v["value"])) for k, v in enumerate(values)] or [(*head, None, it["name"], None, None)]
    return out


def quarterly_income_lines(folder):
    return [(*k, item, v) for k, items in bv.quarter_lines(folder).items() for item, v in items.items()]


def ratio_report(folder):
    lines = brute.templates(folder)["ratio_report"]
    return [(*k, ln["position"], ln["label"], row.get(ln["item"])) for k, row in bv.clean_ratios(folder).items() for ln in lines]


def vendor_ratio_values(folder):
    return [(*k, *[row[name] for name, _ in brute.VENDOR]) for k, row in brute.ratios(folder).items()]


def by_industry(folder):
    groups = {}
    for (t, y), row in bv.clean_ratios(folder).items():
        groups.setdefault((bv.universe(folder)[t][1], y), []).append(row)
    return groups


def industry_ratio_summary(folder):
    take = lambda rows, name, how: how(found) if (found := [r[name] for r in rows if r[name] is not None]) else None
    return [(*k, len(rows), take(rows, "pe", median), take(rows, "roaa", fmean), take(rows, "debt_to_assets_ratio", fmean))
            for k, rows in by_industry(folder).items()]


def industry_ratio_percentiles(folder):
    out = []
    for k, rows in by_industry(folder).items():
        pe = sorted(r["pe"] for r in rows if r["pe"] is not None)
        if pe:
            out.append((*k, len(pe), *[pe[max(math.ceil(len(pe) * share) - 1, 0)] for share in (0.25, 0.5, 0.75)]))
    return out


def children(folder):
    return {"balance_sheet_load": bv.balance(folder), "income_statement_load": brute.income_statement(folder),
            "cash_flow_indirect_load": brute.cash_flow(folder, "indirect"), "cash_flow_direct_load": brute.cash_flow(folder, "direct"),
            "quarterly_reports_load": list(brute.quarterly_reports(folder)), "price_catchup": list(bv.catchup(folder))}


def cascade_delete_company(folder):
    listing = load(folder, "listing")
    newest = max(r["snapshot"] for r in listing)
    gone = bv.universe(folder).keys() - {tick(r["symbol"]) for r in listing if r["snapshot"] == newest}
    return [(name, t, n) for name, rows in children(folder).items() for t, n in Counter(r[0] for r in rows).items() if t in gone]


def load_summary(folder):
    replies, tables = load(folder, "report_payloads"), children(folder)
    landed = {"balance": [r["ticker"] for r in replies if r["report_type"] == 1], "cash_flow": [r["ticker"] for r in replies if r["report_type"] in (3, 4)],
              "income": [r["cp"] for r in load(folder, "vendor_income")], "quarterly": [r["ticker"] for r in load(folder, "quarter_payloads")],
              "prices": [r["ticker"] for r in load(folder, "quote_payloads")]}
    loaded = {"balance": tables["balance_sheet_load"], "cash_flow": tables["cash_flow_indirect_load"] + tables["cash_flow_direct_load"],
              "income": tables["income_statement_load"], "quarterly": tables["quarterly_reports_load"], "prices": list(brute.price_backfill(folder))}
    out = Counter()
    for name in landed:
        have, came = {r[0] for r in loaded[name]}, {tick(t) for t in landed[name]}
        out.update((name, "loaded" if t in have else "failed" if t in came else "pending") for t in bv.universe(folder))
    return [(*k, n) for k, n in out.items()]


def load_failures(folder):
    out = set()
    for name, kinds in (("balance", (1,)), ("cash_flow", (3, 4))):
        mine = [r for r in load(folder, "report_payloads") if r["report_type"] in kinds and tick(r["ticker"]) in bv.universe(folder)]
        out |= {(name, tick(r["ticker"]), "no usable reply") for r in mine} - \
               {(name, tick(r["ticker"]), "no usable reply") for r in mine if brute.parse_json_array(r["data"])}
    return list(out)


def quarantine_failed_payloads(folder):
    out = set()
    for name in ("report_payloads", "quote_payloads", "quarter_payloads"):
        for r in load(folder, name):
            found = brute.parse_json_array(r["data"])
            if found is None or found == [] and name != "quarter_payloads":
                out.add((name, r["request_id"], tick(r["ticker"]), "not_array" if found is None else "empty"))
    return list(out)


def export_dossier(folder):
    tables = children(folder)
    sections = {"income": tables["income_statement_load"], "balance": tables["balance_sheet_load"],
                "cash_flow": tables["cash_flow_indirect_load"] + tables["cash_flow_direct_load"], "prices": price_history(folder)}
    return [(t, name, n) for name, rows in sections.items() for t, n in Counter(r[0] for r in rows).items()]


QUERIES = {name: getattr(module, f"run_{name}") for module, names in {
    prices: "flatten_quotes latest_price_date price_history latest_prices quote_preview",
    statements: "cash_flow_routing cash_flow_unknown income_statement_wide parse_report_payloads load_failures",
    quarterly: "quarterly_income_lines",
    ratios: "market_cap_by_year ratio_report vendor_ratio_values industry_ratio_summary industry_ratio_percentiles",
    maintenance: "cascade_delete_company load_summary quarantine_failed_payloads export_dossier"}.items() for name in names.split()}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", QUERIES)
def test_values(spark, odd, name):
    def plain(rows):
        return sorted((tuple(float(f"{x:.9g}") + 0.0 if isinstance(x, float) and not math.isnan(x) else x for x in r) for r in rows), key=repr)

    got, want = plain(map(tuple, QUERIES[name](spark, odd).collect())), plain(globals()[name](odd))
    assert len(got) == len(want)
    assert [pair for pair in zip(got, want) if repr(pair[0]) != repr(pair[1])][:3] == []


def test_packed_prices(spark, odd):
    want = {t: [[str(d), *bar] for d, bar in rows] for t, rows in bv.by_ticker(bv.catchup(odd)).items()}
    for r in prices.run_pack_price_json(spark, odd).collect():
        bars = [[b[k] for k in ("date", "open", "high", "low", "close", "volume")] for b in json.loads(r.bars)]
        assert bars == want.pop(r.ticker) and r.n_bars == len(bars)
    assert not want
