"""Reports with approximate distinct counts: exact columns equal, sketches within 10%."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import duck_views
from tests.oracle import normalize

# job -> (module, exact SQL constant, key columns, sketch columns)
CASES = {
    "trace_app_daily": ("trace", "TRACE_APP_DAILY_EXACT_COUNTS_SQL", 3,
                        {"uv", "visitors", "active_users", "bounced_users", "order_users",
                         "exposed_users", "search_exposed_users", "rec_exposed_users",
                         "view_users", "fav_users", "cart_users"}),
    "trace_app_daily_orders": ("trace", "TRACE_APP_DAILY_ORDERS_EXACT_COUNTS_SQL", 3,
                               {"uv", "visitors", "active_users", "bounced_users", "submit_users",
                                "settle_users", "exposed_users", "search_exposed_users",
                                "rec_exposed_users", "view_users", "fav_users", "cart_users",
                                "product_page_users"}),
    "trace_user_daily": ("trace", "TRACE_USER_DAILY_EXACT_COUNTS_SQL", 4, {"device_cnt"}),
    "trace_user_hourly": ("trace", "TRACE_USER_HOURLY_EXACT_COUNTS_SQL", 4, {"device_cnt"}),
    "trace_device_daily": ("trace", "TRACE_DEVICE_DAILY_EXACT_COUNTS_SQL", 3, {"login_devices", "devices"}),
    "ad_reach_approx": ("ads", "AD_REACH_EXACT_SQL", 1, {"users", "province_users"}),
}


def _within(got, want) -> bool:
    if got is None or want is None:
        return got == want
    if want < 20:
        return abs(got - want) <= 2
    return abs(got - want) <= 0.1 * want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_sketch_reports(spark, data_root, job, folder):
    module, sql_name, n_keys, sketched = CASES[job]
    mod = importlib.import_module(f"eventide.plans.{module}")
    path = f"{data_root}/{folder}"
    df = getattr(mod, job)(spark, path)
    names = df.columns
    got = {tuple(normalize(v) for v in r[:n_keys]): r for r in df.collect()}
    cur = duck_views(path).execute(getattr(mod, sql_name))
    assert [d[0] for d in cur.description] == names
    want = {tuple(normalize(v) for v in r[:n_keys]): r for r in cur.fetchall()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for i, name in enumerate(names[n_keys:], start=n_keys):
            if name in sketched:
                assert _within(g[i], w[i]), (job, key, name, g[i], w[i])
            else:
                assert normalize(g[i]) == normalize(w[i]), (job, key, name, g[i], w[i])
