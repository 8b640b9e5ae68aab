"""Stock allocation, demand forecasts, linked accounts and rule enforcement on whole stores and on small rows."""

import random
from collections import defaultdict
from datetime import date

import pytest

from retailframes import schema as S
from retailframes.plans import accounts, enforcement, fulfilment, integrity
from retailframes.plans.fulfilment_sql import ALLOCATED_STOCK_SQL

from . import brute
from .conftest import data, duck_rows, rows_of


def groups_of(links):
    """The smallest node of each node's group, by merging sets."""
    group = {}
    for a, b in links:
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update({n: joined for n in joined})
    return {n: min(g) for n, g in group.items()}


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_allocated_stock(spark, store):
    got = rows_of(fulfilment.allocate_stock_job(spark, data(store)))
    assert got and got == duck_rows(data(store), ALLOCATED_STOCK_SQL)


@pytest.mark.parametrize("store", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_years_month(spark, store):
    sold = duck_rows(data(store), """
        SELECT i.product_id, year(o.order_date) * 12 + month(o.order_date), sum(i.quantity)
        FROM (SELECT DISTINCT * FROM shop_order_item) i
        JOIN (SELECT id, arg_max(status, updated_at) AS status, arg_max(order_date, updated_at) AS order_date
              FROM shop_orders GROUP BY id) o ON i.order_id = o.id
        WHERE rtrim(lower(strip_accents(o.status))) NOT IN ('cart', 'cancelled') GROUP BY ALL""")
    sold = {(p, m): int(n) for p, m, n in sold}
    got = [(r.product_id, int(r.month[:4]) * 12 + int(r.month[5:]), r.units)
           for r in fulfilment.forecast_demand_job(spark, data(store)).collect()]
    products = duck_rows(data(store), "SELECT DISTINCT id FROM shop_product")
    assert sorted(g[:2] for g in got) == sorted((p, 2026 * 12 + m) for p, in products for m in (10, 11, 12))
    assert all(units >= 0 for *_, units in got)
    error = sum(abs(units - sold.get((p, m), 0)) for p, m, units in got)
    assert error <= 0.9 * sum(abs(sold.get((p, m - 12), 0) - sold.get((p, m), 0)) for p, m, _ in got)


def test_forecast_never_reads_later_orders(spark):
    store = fulfilment.load_store(spark, data("sf0.001"), fulfilment.TABLES)
    start = date(2026, 7, 1)
    earlier = store | {"orders": store["orders"].where("order_date < '2026-07-01'")}
    assert rows_of(fulfilment.forecast_demand(store, start, 14)) == rows_of(fulfilment.forecast_demand(earlier, start, 14))


def test_connected_chains_stars_and_loops(spark):
    names = random.Random(5).sample(range(10_000), 400)
    links = list(zip(names[:200], names[1:200])) + [(names[200], n) for n in names[201:300]]
    links += [(names[i], names[300 + (i - 299) % 50]) for i in range(300, 350)] + [(names[0], names[1]), (names[399], names[399])]
    got = accounts.connected(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups_of(link for link in links if link[0] != link[1])
    assert len(got) == len(want) and {r.node: r.root for r in got} == want


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_linked_accounts(spark, store):
    t = brute.load(data(store))
    place = {r.id: tuple(map(brute.fold, (r.street, r.number, r.city))) for r in t["address"].itertuples()}
    used = {(r.user_id, place[r.id]) for r in t["address"].itertuples()}
    orders = t["orders"].sort_values("updated_at").drop_duplicates("id", keep="last")
    used |= {(r.user_id, place[r.address_id]) for r in orders.itertuples() if r.address_id in place}
    users, places = defaultdict(list), defaultdict(set)
    for user, where in used:
        users[where].append(user)
    root = groups_of((min(us), u) for us in users.values() for u in us)
    members = defaultdict(set)
    for user, where in used:
        members[root[user]].add(user)
        places[root[user]].add(where)
    want = sorted((u, g, len(us), len(places[g])) for g, us in members.items() if len(us) > 1 for u in us)
    assert want and sorted(map(tuple, accounts.linked_accounts_job(spark, data(store)).collect())) == want


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_enforced_store(spark, tmp_path, store):
    held = {(r.table_name, r.row_id): r.rule for r in enforcement.enforce_store_rules(spark, data(store), str(tmp_path)).collect()}
    kept = {name: spark.read.parquet(str(tmp_path / "kept" / t.stored)) for name, t in S.TABLES.items()}
    assert integrity.store_violations(kept).count() == 0
    ids = {name: {r.id for r in df.select("id").collect()} for name, df in kept.items()}
    broken = defaultdict(set)
    for table, rule, _, row in brute.violations(data(store)):
        broken[table, row].add(rule)
    for name, t in S.TABLES.items():
        rows = {r.id: r for r in enforcement.load_store(spark, data(store), [name])[name].collect()}
        quarantined = spark.read.parquet(str(tmp_path / "quarantine" / t.stored))
        assert quarantined.columns == [*t.column_names, "rule"]
        assert {i for n, i in held if n == t.stored} == {r.id for r in quarantined.collect()} == set(rows) - ids[name]
        for i in set(rows) - ids[name]:
            own = [r for r in enforcement.ROW_RULES if r in broken[t.stored, i]]
            current = t.version_column is None
            lost = any(rows[i][fk.column] is not None and rows[i][fk.column] not in ids[fk.parent] for fk in t.foreign_keys)
            if current:
                assert held[t.stored, i] == (own[0] if own else "foreign_key" if lost else "unique")
            assert held[t.stored, i] != "unique" or "unique" in broken[t.stored, i]
    assert held
