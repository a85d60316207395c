"""Declared schemas of the landed tables and of the stored warehouse tables.

Landed tables are always read with these schemas, never inferred, so a vendor
adding a column or a file with a drifting type cannot change a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING = _schema(
    ("symbol", S), ("organ_name", S), ("icb_name2", S), ("icb_name3", S), ("icb_name4", S),
    ("com_type_code", S), ("icb_code1", S), ("icb_code2", S), ("icb_code3", S), ("icb_code4", S),
    ("snapshot", DT),
)

EXCHANGE_MEMBERS = _schema(("exchange", S), ("symbol", S), ("snapshot", DT))

STATEMENT_TEMPLATES = _schema(
    ("statement", S), ("position", I), ("label", S), ("item", S), ("aliases", T.ArrayType(S)),
)

REPORT_PAYLOADS = _schema(
    ("request_id", L), ("ticker", S), ("report_type", I), ("fetched_at", TS), ("data", S),
)

QUARTER_PAYLOADS = _schema(
    ("request_id", L), ("ticker", S), ("year", I), ("quarter", I), ("fetched_at", TS), ("data", S),
)

QUOTE_PAYLOADS = _schema(("request_id", L), ("ticker", S), ("fetched_at", TS), ("data", S))

PRICE_UPDATES = _schema(
    ("request_id", L), ("pos", I), ("ticker", S), ("received_at", TS), ("date", S),
    ("priceOpen", D), ("priceHigh", D), ("priceLow", D), ("priceClose", D),
    ("volume", D), ("totalVolume", D),
)

CORPORATE_ACTIONS = _schema(("action_id", L), ("ticker", S), ("received_at", TS), ("ex_date", DT),
                            ("split_ratio", D), ("cash_dividend", D))

# Vendor income columns: fold(vendor label) of each reported line, in vendor order.
VENDOR_INCOME_METRICS = [
    "doanh_thu_gop_ban_hang_va_dich_vu", "cac_khoan_giam_tru", "dt_thuan", "gia_von_ban_hang",
    "ln_gop", "thu_nhap_tc", "chi_phi_hoat_dong_tai_chinh", "chi_phi_lai_vay",
    "lai_lo_tu_lien_doanh_lien_ket", "chi_phi_ban_hang", "chi_phi_quan_ly_doanh_nghiep",
    "ln_tu_hdkd", "thu_nhap_khac", "thu_nhap_chi_phi_khac_rong", "loi_nhuan_khac",
    "ln_truoc_thue", "thue_tndn_hien_hanh", "thue_tndn_hoan_lai", "ln_rong", "cd_thieu_so",
    "cd_cong_ty_me", "ma_ck", "tang_truong_dt", "doanh_thu_vnd", "lnst_cong_ty_me_vnd",
    "tang_truong_ln", "lai_lo_lien_doanh_lien_ket_rong",
]
VENDOR_INCOME = _schema(("cp", S), ("nam", I), *[(m, D) for m in VENDOR_INCOME_METRICS],
                        ("fetched_at", TS))

# Vendor ratio columns: fold(vendor ratio name), percentages given as fractions.
VENDOR_RATIO_METRICS = [
    "ev_ebitda", "bien_loi_nhuan_gop", "bien_loi_nhuan_rong", "thanh_toan_hien_hanh",
    "so_ngay_phai_thu_binh_quan", "so_ngay_ton_kho_binh_quan", "vong_quay_hang_ton_kho",
    "vong_quay_tai_san", "no_vay_vcsh", "chu_ky_tien_mat", "thanh_toan_tien_mat",
    "ebit_ty_dong", "ebitda_ty_dong", "p_e", "p_b", "p_s", "eps_vnd", "bvps_vnd", "roe", "roa",
    "von_hoa_ty_dong", "so_cp_luu_hanh_trieu_cp", "ty_suat_co_tuc", "don_bay_tai_chinh",
    "thanh_toan_nhanh",
]
VENDOR_RATIOS = _schema(("cp", S), ("nam", I), ("ky", I), *[(m, D) for m in VENDOR_RATIO_METRICS],
                        ("fetched_at", TS))

LANDED = {
    "listing": LISTING,
    "exchange_members": EXCHANGE_MEMBERS,
    "statement_templates": STATEMENT_TEMPLATES,
    "report_payloads": REPORT_PAYLOADS,
    "quarter_payloads": QUARTER_PAYLOADS,
    "quote_payloads": QUOTE_PAYLOADS,
    "price_updates": PRICE_UPDATES,
    "vendor_income": VENDOR_INCOME,
    "vendor_ratios": VENDOR_RATIOS,
    "corporate_actions": CORPORATE_ACTIONS,
}

# Stored tables.
COMPANIES = _schema(("ticker", S), ("company_name", S), ("industry_name", S))
STATEMENT_LINES = _schema(("ticker", S), ("statement", S), ("year", I), ("item", S),
                          ("position", I), ("value", D))
DAILY_PRICES = _schema(("ticker", S), ("date", DT), ("open", D), ("high", D), ("low", D),
                       ("close", D), ("volume", L))
QUARTERLY_REPORTS = _schema(("ticker", S), ("year", I), ("quarter", I), ("data", S),
                            ("inserted_at", TS))
QUOTE_STAGING = _schema(("ticker", S), ("data", S), ("first_staged_at", TS), ("replies", L))
QUOTE_REPLIES = _schema(("request_id", L), ("ticker", S), ("fetched_at", TS))
FAILURES = _schema(("source", S), ("request_id", L), ("ticker", S), ("reason", S))

RATIO_COLUMNS = [
    "eps", "bvps", "pe", "pb", "ps", "ebit_margin", "roaa", "roea", "roce", "revenue_growth",
    "net_income_growth", "quick_ratio", "interest_coverage_ratio", "payable_turnover",
    "days_payable_outstanding", "cash_conversion_cycle", "debt_to_assets_ratio",
    "operating_cash_flow_to_revenue_ratio", "operating_cash_flow_to_total_assets_ratio",
    "operating_cash_flow_to_equity_ratio", "operating_cash_flow_per_share", "ev_ebitda",
    "gross_margin", "net_margin", "current_ratio", "days_sales_outstanding",
    "days_inventory_outstanding", "inventory_turnover", "total_asset_turnover",
    "debt_to_equity_ratio",
]
FINANCIAL_RATIO = _schema(("ticker", S), ("year", I), *[(c, D) for c in RATIO_COLUMNS])
