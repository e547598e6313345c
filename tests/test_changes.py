"""Change envelopes, routing by live rule versions, dimension upserts and change history."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest

from shoplake.operators import changes as ch
from shoplake.plans import jobs

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
CHANGE_SCHEMA = "seq bigint, commit_time timestamp, topic string, op string, before string, after string"
RULE_SCHEMA = (
    "seq bigint, commit_time timestamp, op string, source_table string, operate_type string, sink_type string, "
    "sink_table string, sink_columns string, sink_pk string, sink_extend string"
)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_envelopes_one_per_seq_with_images(spark, sf001):
    raw = pd.read_parquet(os.path.join(sf001, "db_changes.parquet"))
    env = jobs.change_ingest(spark, sf001).toPandas()
    assert len(env) == raw.seq.nunique()
    assert set(env.type) <= {"insert", "update", "delete"}
    sample = raw.drop_duplicates("seq").set_index("seq")
    for r in env.sample(50, random_state=1).itertuples():
        src = sample.loc[r.seq]
        after = json.loads(src.after) if isinstance(src.after, str) else {}
        assert set(dict(r.after)) == set(after)
        for k, v in after.items():
            got = dict(r.after)[k]
            if v is None:
                assert got is None
            elif isinstance(v, str):
                assert got == v
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                assert float(got) == float(v)


def test_routing_by_rule_version(spark):
    # Made-up rule history: a rule is created, its columns change, it is deleted, then re-created.
    rules = spark.createDataFrame(
        [
            (1, at(0), "READ", "t", "insert", "kafka", "dwd_t", "id,a", "id", None),
            (2, at(10), "UPDATE", "t", "insert", "kafka", "dwd_t", "id", "id", None),
            (3, at(20), "DELETE", "t", "insert", "kafka", "dwd_t", "id", "id", None),
            (4, at(30), "CREATE", "t", "insert", "hbase", "dim_t", "id,a", None, None),
            (5, at(0), "READ", "T", "update", "kafka", "dwd_x", "id", "id", None),
            (6, at(0), "READ", "t", "update", "clickhouse", "x", "id", "id", None),
        ],
        RULE_SCHEMA,
    )
    img = json.dumps({"id": 1, "a": "x", "b": 2})
    changes = spark.createDataFrame(
        [
            (1, at(5), "s.db.t", "CREATE", None, img),
            (2, at(10), "s.db.t", "READ", None, img),
            (3, at(25), "s.db.t", "CREATE", None, img),
            (4, at(35), "s.db.t", "CREATE", None, img),
            (5, at(35), "s.db.t", "UPDATE", img, img),
            (6, at(36), "s.db.t", "DELETE", img, None),
            (7, at(36), "s.db.u", "CREATE", None, img),
        ],
        CHANGE_SCHEMA,
    )
    tables = ch.ChangeTables(changes, rules)
    routed = {r.seq: (r.sink_table, dict(r.data)) for r in tables.routed.collect()}
    assert routed == {1: ("dwd_t", {"id": "1", "a": "x"}), 2: ("dwd_t", {"id": "1"}), 4: ("dim_t", {"id": "1", "a": "x"})}
    assert sorted(r.seq for r in tables.unrouted.collect()) == [3, 7]


def test_dimension_last_write_per_column(spark):
    rules = spark.createDataFrame(
        [
            (1, at(0), "READ", "tm", "insert", "hbase", "dim_tm", "id,tm_name,logo_url", None, None),
            (2, at(0), "READ", "tm", "update", "hbase", "dim_tm", "id,tm_name", None, None),
        ],
        RULE_SCHEMA,
    )
    changes = spark.createDataFrame(
        [
            (1, at(1), "s.db.tm", "CREATE", None, json.dumps({"id": 7, "tm_name": "a", "logo_url": "u"})),
            (2, at(2), "s.db.tm", "UPDATE", None, json.dumps({"id": 7, "tm_name": "O'Neil", "logo_url": "v"})),
            (3, at(3), "s.db.tm", "DELETE", json.dumps({"id": 7}), None),
            (4, at(4), "s.db.tm", "CREATE", None, json.dumps({"id": 8, "tm_name": None, "logo_url": "w"})),
        ],
        CHANGE_SCHEMA,
    )
    state = {(r.sink_table, r.id): (dict(r.data), r.last_seq) for r in ch.ChangeTables(changes, rules).dimension_state.collect()}
    assert state[("dim_tm", "7")] == ({"id": "7", "tm_name": "O'Neil", "logo_url": "u"}, 2)
    assert state[("dim_tm", "8")] == ({"id": "8", "tm_name": None, "logo_url": "w"}, 4)


def test_retractions_and_current_rows(spark):
    changes = spark.createDataFrame(
        [
            (1, at(1), "s.db.base_trademark", "CREATE", None, json.dumps({"id": 1, "tm_name": "a", "logo_url": None})),
            (2, at(2), "s.db.base_trademark", "UPDATE", json.dumps({"id": 1, "tm_name": "a", "logo_url": None}),
             json.dumps({"id": 1, "tm_name": "b", "logo_url": None})),
            (3, at(3), "s.db.base_trademark", "DELETE", json.dumps({"id": 1, "tm_name": "b", "logo_url": None}), None),
            (4, at(4), "s.db.base_trademark", "READ", None, json.dumps({"id": 2, "tm_name": "c", "logo_url": "x"})),
        ],
        CHANGE_SCHEMA,
    )
    env = ch.change_envelopes(changes)
    rows = ch.changelog_retractions(env, "base_trademark", ["id", "tm_name", "logo_url"]).orderBy("seq", "ord").collect()
    assert [(r.seq, r.ord, r.is_add, r.tm_name) for r in rows] == [
        (1, 1, True, "a"), (2, 1, False, "a"), (2, 2, True, "b"), (3, 1, False, "b"), (4, 1, True, "c")
    ]
    current = ch.current_source_rows(env, "base_trademark").collect()
    assert [(r.id, r.last_seq) for r in current] == [(2, 4)]


def test_price_history_periods(spark):
    def sku(price):
        return json.dumps({"id": 5, "price": price})

    changes = spark.createDataFrame(
        [
            (1, at(1), "s.db.sku_info", "READ", None, sku(10.0)),
            (2, at(2), "s.db.sku_info", "UPDATE", sku(10.0), sku(10)),
            (3, at(3), "s.db.sku_info", "UPDATE", sku(10), sku(12.5)),
            (4, at(4), "s.db.sku_info", "DELETE", sku(12.5), None),
            (5, at(5), "s.db.sku_info", "CREATE", None, sku(12.5)),
        ],
        CHANGE_SCHEMA,
    )
    got = ch.price_history(ch.change_envelopes(changes)).orderBy("valid_from").collect()
    def naive(t):
        return None if t is None else t.replace(tzinfo=None)

    assert [(float(r.price), r.valid_from, r.valid_to) for r in got] == [
        (10.0, naive(at(1)), naive(at(3))), (12.5, naive(at(3)), naive(at(4))), (12.5, naive(at(5)), None)
    ]


def test_rules_as_of(spark, sf001):
    got = jobs.current_route_rules(spark, sf001, as_of="2024-03-09 03:00:00").toPandas()
    keys = set(zip(got.source_table, got.operate_type))
    assert ("favor_info", "insert") not in keys
    got_later = jobs.current_route_rules(spark, sf001).toPandas()
    assert ("favor_info", "insert") in set(zip(got_later.source_table, got_later.operate_type))


def test_dim_schemas_from_first_rule(spark, sf001):
    got = jobs.dim_schemas(spark, sf001).toPandas()
    tm = got[got.sink_table == "dim_base_trademark"].sort_values("position")
    assert tm.column_name.tolist() == ["id", "tm_name", "logo_url"]
    assert tm.is_pk.tolist() == [True, False, False]


def _numbers_equal(a, b):
    if a == b:
        return True
    try:
        return float(a) == float(b)
    except (TypeError, ValueError):
        return False


def _maps_equal(a: dict, b: dict) -> bool:
    return set(a) == set(b) and all(
        (a[k] is None and b[k] is None) or (a[k] is not None and b[k] is not None and _numbers_equal(a[k], b[k]))
        for k in a
    )



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routing_and_dimensions_match_reference(spark, data_root, folder):
    from tests import plain_reference as ref

    base = os.path.join(data_root, folder)
    changes = pd.read_parquet(os.path.join(base, "db_changes.parquet"))
    rules = pd.read_parquet(os.path.join(base, "route_rules.parquet"))
    routed, unrouted = ref.route(changes, rules)
    got = {r.seq: r for r in jobs.change_routing(spark, base).collect()}
    assert set(got) == {r["seq"] for r in routed}
    for r in routed:
        g = got[r["seq"]]
        assert (g.sink_type, g.sink_table) == (r["sink_type"], r["sink_table"])
        assert _maps_equal(dict(g.data), r["data"])
    assert sorted(r.seq for r in jobs.unrouted_changes(spark, base).collect()) == sorted(unrouted)
    state = ref.dimension_state(routed)
    got_state = {(r.sink_table, r.id): (dict(r.data), r.last_seq) for r in jobs.dim_upsert(spark, base).collect()}
    assert set(got_state) == set(state)
    for key, (data, last_seq) in state.items():
        assert got_state[key][1] == last_seq
        assert _maps_equal(got_state[key][0], data)
