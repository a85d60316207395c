"""Row-by-row versions of adjusted prices, returns, indexes and valuations.

Plain Python over the tables that ``brute`` makes, with loops in place of windows and joins.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import lru_cache

import brute
from brute import load, nan_none, tick

AS_OF = dt.date(2026, 1, 6)
catchup = lru_cache(brute.price_catchup)
universe = lru_cache(brute.universe)
balance = lru_cache(brute.balance_sheet)


def finite(x):
    return x is not None and math.isfinite(x)


def by_ticker(table):
    out = {}
    for (t, d), bar in table.items():
        out.setdefault(t, []).append((d, bar))
    return {t: sorted(rows, key=lambda r: r[0]) for t, rows in out.items()}


@lru_cache
def price_adjustments(folder):
    actions = {}
    for a in load(folder, "corporate_actions"):
        key, order = (tick(a["ticker"]), a["ex_date"]), (a["received_at"], a["action_id"])
        if a["ex_date"] <= AS_OF and (key not in actions or order > actions[key][0]):
            actions[key] = order, a
    out = {}
    for t, rows in by_ticker(catchup(folder)).items():
        factors = []
        for (of, day), (_, a) in actions.items():
            if of != t:
                continue
            before = [bar[3] for d, bar in rows if d < day and finite(bar[3])]
            split = a["split_ratio"] if finite(a["split_ratio"]) and a["split_ratio"] > 0 else 1.0
            paid = 0.0
            if before and before[-1] > 0 and a["cash_dividend"] is not None and 0 < a["cash_dividend"] / 1000 / before[-1] < 1:
                paid = a["cash_dividend"] / 1000 / before[-1]
            factors.append((day, (1 - paid) / split, split))
        for d, bar in rows:
            price = math.prod(f for day, f, _ in factors if day > d)
            volume = math.prod(s for day, _, s in factors if day > d)
            out[t, d] = [*[None if x is None else x * price for x in bar[:4]], None if bar[4] is None else bar[4] * volume, price]
    return out


def closes(folder):
    kept = {k: [v[3]] for k, v in price_adjustments(folder).items() if finite(v[3]) and v[3] > 0}
    return {t: [(d, bar[0]) for d, bar in rows] for t, rows in by_ticker(kept).items()}


def total_return_by_year(folder):
    out = {}
    for t, rows in closes(folder).items():
        for year in {d.year for d, _ in rows}:
            mine, last = [c for d, c in rows if d.year == year], [c for d, c in rows if d.year == year - 1]
            out[t, year] = [(mine[-1] / last[-1] - 1) * 100 if last else None,
                            min((c / max(mine[: i + 1]) - 1) * 100 for i, c in enumerate(mine))]
    return out


def industry_price_index(folder):
    returns = {}
    for t, rows in closes(folder).items():
        for (_, a), (d, b) in zip(rows, rows[1:]):
            returns.setdefault((universe(folder)[t][1], d), []).append(b / a - 1)
    out, level = {}, {}
    for industry, d in sorted(returns, key=lambda k: k[1]):
        found = returns[industry, d]
        mean = math.fsum(found) / len(found)
        level[industry] = level.get(industry, 100.0) * (1 + mean)
        out[industry, d] = [len(found), mean, level[industry]]
    return out


def balance_sheet_history(folder):
    """Every reply alone, through the loader's row-by-row version, merged from new to old."""
    lines = brute.templates(folder)["balance"]
    repeated = {ln["label"].strip().rsplit("_", 1)[0] for ln in lines if ln["label"].strip()[-2:] in ("_0", "_1", "_2", "_3")}
    replies = {r["request_id"]: r for r in load(folder, "report_payloads")
               if r["report_type"] == 1 and tick(r["ticker"]) in universe(folder) and (brute.parse_json_array(r["data"]) or [])}
    found = {}
    for r in sorted(replies.values(), key=lambda r: (r["fetched_at"], r["request_id"]), reverse=True):
        cells, _ = brute._cells(brute.parse_json_array(r["data"]), repeated)
        for ln in lines:
            for (year, label), values in cells.items():
                if label == ln["label"].strip() and values:
                    found.setdefault((tick(r["ticker"]), year), {}).setdefault(ln["position"], (sum(values) / len(values), r["request_id"]))
    return {(t, y, ln["item"], ln["position"]): list(cells.get(ln["position"], (None, None))) for (t, y), cells in found.items() for ln in lines}


def quarter_values(data, year, quarter, names):
    """Mean per item of the values that a quarterly reply gives for its own quarter; None without any."""
    out = {}
    for it in brute.parse_json_array(data) or []:
        item = names.get((it.get("name") or "").strip(brute.WS)) if isinstance(it, dict) else None
        if item:
            out.setdefault(item, []).extend(nan_none(v.get("value")) for v in brute.parse_values(it.get("values")) or []
                                            if v.get("year") == year and v.get("quarter") == quarter)
    clean = {item: [v for v in values if v is not None] for item, values in out.items()}
    return {item: sum(v) / len(v) if v else None for item, v in clean.items()}


def income_names(folder):
    return {ln["label"].strip(): ln["item"] for ln in brute.templates(folder)["income"]}


@lru_cache
def quarter_lines(folder):
    names = income_names(folder)
    return {k: quarter_values(data, k[1], k[2], names) for k, data in brute.quarterly_reports(folder).items()}


def income_reconciliation(folder):
    quarters, out = quarter_lines(folder), {}
    for t, _, y, item, _, value in brute.income_statement(folder):
        found = [v for q in range(1, 5) if (v := quarters.get((t, y, q), {}).get(item)) is not None]
        total = math.fsum(found) if len(found) == 4 else None
        out[t, y, item] = [value, len(found), total, None if value is None or total is None else value - total]
    return out


def capital(folder, ticker, year):
    known = [(y, v) for t, _, y, item, _, v in balance(folder) if t == ticker and item == "capital" and v is not None and y <= year]
    return max(known)[1] / 10000 if known else None


def trailing(income, year, quarter):
    number = year * 4 + quarter - 1
    found = [income.get((n // 4, n % 4 + 1)) for n in range(number - 3, number + 1)]
    return None if None in found else math.fsum(found)


def quarterly_ratios(folder):
    incomes, out = {}, {}
    for (t, y, q), items in quarter_lines(folder).items():
        incomes.setdefault(t, {})[y, q] = items.get("parent_income")
    rows = by_ticker(catchup(folder))
    for t, y, q in quarter_lines(folder):
        income, shares = trailing(incomes[t], y, q), capital(folder, t, y)
        last = [bar[3] for d, bar in rows.get(t, []) if (d.year, (d.month + 2) // 3) == (y, q) and bar[3] is not None]
        close = last[-1] * 1000 if last else None
        out[t, y, q] = [income, close, brute._r(brute._fd(income, shares), 2), brute._r(brute._fd(brute._mul(close, shares), income), 2)]
    return out


def point_in_time_valuation(folder):
    names, replies, out = income_names(folder), {}, {}
    for r in load(folder, "quarter_payloads"):
        found = brute.parse_json_array(r["data"])
        if tick(r["ticker"]) in universe(folder) and found != [] and 2019 <= r["year"] <= 2026 and 1 <= r["quarter"] <= 4:
            value = quarter_values(r["data"], r["year"], r["quarter"], names).get("parent_income")
            replies.setdefault(tick(r["ticker"]), []).append((r["fetched_at"], r["request_id"], r["year"], r["quarter"], value))
    for t, rows in by_ticker(catchup(folder)).items():
        told, income, at = sorted(replies.get(t, []), key=lambda r: r[:2]), {}, 0
        shares = {}
        for d, bar in rows:
            while at < len(told) and told[at][0] < dt.datetime.combine(d, dt.time()):
                income[told[at][2:4]] = told[at][4]
                at += 1
            last = max((k for k, v in income.items() if v is not None), default=(None, None))
            total = trailing(income, *last) if last[0] else None
            if d.year not in shares:
                shares[d.year] = capital(folder, t, d.year - 1)
            cap = brute._mul(brute._mul(bar[3], 1000.0), shares[d.year])
            out[t, d] = [*last, total, cap, brute._r(brute._fd(cap, total), 2)]
    return out


def clean_ratios(folder):
    zero = {"eps", "bvps", "pe", "pb", "ps", "ebit_margin", "quick_ratio", "interest_coverage_ratio", "operating_cash_flow_to_revenue_ratio",
            "operating_cash_flow_to_total_assets_ratio", "operating_cash_flow_to_equity_ratio", "operating_cash_flow_per_share", "ev_ebitda",
            "gross_margin", "net_margin", "current_ratio"}
    first = {"roaa", "roea", "roce", "revenue_growth", "net_income_growth", "payable_turnover", "days_payable_outstanding", "cash_conversion_cycle"}
    return {(t, y): {k: v if finite(v) and not (v == 0 and (k in zero or k in first and y == 2019)) else None for k, v in row.items()}
            for (t, y), row in brute.ratios(folder).items()}


def ratio_backtest(folder):
    half = {}
    for t, rows in closes(folder).items():
        for d, c in rows:
            if d.month <= 6:
                half[t, d.year] = c
    found, out = {}, {}
    for (t, y), row in clean_ratios(folder).items():
        if dt.date(y + 2, 6, 30) <= AS_OF and (t, y + 1) in half and (t, y + 2) in half:
            for name, value in row.items():
                if value is not None:
                    found.setdefault((name, y), []).append((value, (half[t, y + 2] / half[t, y + 1] - 1) * 100))
    for (name, y), rows in found.items():
        for value, change in rows:
            bucket = 1 + 5 * sum(v < value for v, _ in rows) // len(rows)
            out.setdefault((name, y, bucket), []).append(change)
    return {k: [len(v), math.fsum(v) / len(v)] for k, v in out.items()}
