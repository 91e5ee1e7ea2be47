"""The stored incremental order load on made-up orders: marks, merges, restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from encore.plans import loading as ld
from encore.sources.tables import CLEAN_ORDER_COLUMNS
from tests import builders as b

UTC = dt.timezone.utc
RUN_AT = dt.datetime(2018, 6, 1, tzinfo=UTC)


def table(spark, store):
    return {r["order_id"]: r for r in ld.read_clean_orders(spark, store).collect()}


def state(spark, store):
    r = ld.read_state(spark, store).first()
    return r["last_load_timestamp"], r["rows_loaded"]


def test_marked_runs(spark, workdir):
    """Rows at or before the mark are never loaded; the mark and count move with the batch."""
    store = ld.OrderStore(workdir)
    run1 = b.orders(spark, [("a", "c1", "shipped", "2018-01-01", None),
                            ("b", "c2", "delivered", "2018-01-02", "2018-01-05"),
                            (None, "c3", "shipped", "2018-01-03", None),
                            ("d", None, "shipped", "2018-01-01", None),
                            ("e", "c5", "shipped", None, None)])
    r = ld.run_order_load(spark, store, run1, 0, RUN_AT, rule="export")
    assert (r.rows_read, r.rows_rejected, r.rows_inserted) == (5, 2, 3)
    assert sorted(table(spark, store)) == ["a", "b", "e"]
    mark, loaded = state(spark, store)
    assert (mark.day, loaded) == (3, 5)

    assert ld.run_order_load(spark, store, run1, 1, RUN_AT, rule="export").rows_read == 0

    run3 = run1.where("order_id <> 'a' OR order_id IS NULL").unionByName(
        b.orders(spark, [("a", "c1", "canceled", "2018-01-01", None),
                         ("f", "c6", "shipped", "2018-01-03", None),
                         ("g", "c7", "shipped", "2018-01-02", None)]))
    assert ld.run_order_load(spark, store, run3, 2, RUN_AT, rule="export").rows_read == 0
    assert table(spark, store)["a"]["order_status"] == "shipped"

    run4 = run3.where("order_id <> 'b' OR order_id IS NULL").unionByName(
        b.orders(spark, [("b", "c9", "canceled", "2018-02-01", None),
                         ("h", "c8", "shipped", "2018-01-04", None)]))
    r = ld.run_order_load(spark, store, run4, 3, RUN_AT, rule="export")
    assert (r.rows_read, r.rows_inserted, r.rows_updated) == (2, 1, 1)
    rows = table(spark, store)
    assert sorted(rows) == ["a", "b", "e", "h"]
    assert (rows["b"]["order_status"], rows["b"]["customer_id"], rows["b"]["order_month"],
            rows["b"]["is_canceled"]) == ("canceled", "c2", 1, 1)
    mark, loaded = state(spark, store)
    assert ((mark.month, mark.day), loaded) == ((2, 1), 7)
    log = ld.read_log(spark, store).orderBy("batch_id").collect()
    assert [x["rows_read"] for x in log] == [5, 0, 0, 2]


EXPORT = [("o1", "c1", "delivered", "2018-01-05", "2018-01-09"),
          ("o2", "c2", "shipped", "2018-02-05", None),
          ("o3", "c3", "shipped", "2018-03-05", None)]
FEED = [(1, "o2", "c2", "delivered", "2018-02-05", "2018-03-10", "2018-03-10"),
        (2, "o4", "c4", "created", "2018-03-11", "2018-03-11", "2018-03-11"),
        (3, "o4", "c4", "approved", "2018-03-11", "2018-03-12", "2018-03-12"),
        (2, "o4", "c4", "created", "2018-03-11", "2018-03-11", "2018-03-12"),
        (4, "o3", "c3", "canceled", "2018-03-05", "2018-03-12", "2018-03-13")]


def run_all(spark, store, on_step=None):
    ld.run_order_load(spark, store, b.orders(spark, EXPORT), 0, RUN_AT, rule="export",
                      on_step=on_step)
    ld.run_order_load(spark, store, b.updates(spark, FEED), 1, RUN_AT, rule="feed",
                      use_mark=False, on_step=on_step)


def snapshot(spark, store):
    log = sorted(tuple(r) for r in ld.read_log(spark, store).drop("run_at").collect())
    changes = sorted(tuple(r) for r in ld.read_changes(spark, store).collect())
    rows = sorted(tuple(r[c] for c in CLEAN_ORDER_COLUMNS)
                  for r in ld.read_clean_orders(spark, store).collect())
    return rows, log, state(spark, store), changes


@pytest.fixture(scope="module")
def uninterrupted(spark):
    import tempfile
    store = ld.OrderStore(tempfile.mkdtemp(prefix="run-"))
    run_all(spark, store)
    return snapshot(spark, store)


def test_feed_merge(spark, uninterrupted):
    rows = {r[0]: r for r in uninterrupted[0]}
    assert sorted(rows) == ["o1", "o2", "o3", "o4"]
    assert rows["o2"][2] == "delivered" and rows["o3"][2] == "canceled"
    assert rows["o4"][2] == "approved"
    batch0 = {r[0]: (r[15], r[16]) for r in uninterrupted[3] if r[13] == 0}
    assert batch0 == {"o1": ("insert", None), "o2": ("insert", None), "o3": ("insert", None)}
    batch1 = {r[0]: (r[15], r[16]) for r in uninterrupted[3] if r[13] == 1}
    assert batch1 == {"o2": ("update", "shipped"), "o3": ("update", "shipped"),
                      "o4": ("insert", None)}


@pytest.mark.parametrize("stop_at", ["stage", "clean", "merge", "overwrite", "changes", "log", "state"])
@pytest.mark.parametrize("batch", [0, 1])
def test_rerun_after_stop(spark, workdir, uninterrupted, stop_at, batch):
    """A run stopped before any of its writes and then rerun ends as an uninterrupted one."""
    store = ld.OrderStore(workdir)
    calls = {"n": 0}

    def stop(name):
        if name == stop_at:
            calls["n"] += 1
            if calls["n"] == batch + 1:
                raise RuntimeError(f"stopped at {name}")

    with pytest.raises(RuntimeError):
        run_all(spark, store, on_step=stop)
    run_all(spark, store)
    assert snapshot(spark, store) == uninterrupted


def test_same_source_twice_changes_nothing(spark, workdir, uninterrupted):
    store = ld.OrderStore(workdir)
    run_all(spark, store)
    r = ld.run_order_load(spark, store, b.updates(spark, FEED), 2, RUN_AT, rule="feed",
                          use_mark=False)
    assert r.rows_inserted == 0
    rows, _, _, changes = snapshot(spark, store)
    assert rows == uninterrupted[0]
    assert [c for c in changes if c[13] == 2] == []


def test_untouched_partitions_survive(spark, workdir):
    store = ld.OrderStore(workdir)
    ld.run_order_load(spark, store, b.orders(spark, EXPORT), 0, RUN_AT, rule="export")
    january = sorted(glob.glob(f"{store.clean_orders}/order_year=2018/order_month=1/*.parquet"))
    stamps = [os.path.getmtime(p) for p in january]
    feed = b.updates(spark, [(9, "o3", "c3", "canceled", "2018-03-05", "2018-03-12", "2018-03-13")])
    ld.run_order_load(spark, store, feed, 1, RUN_AT, rule="feed", use_mark=False)
    assert sorted(glob.glob(f"{store.clean_orders}/order_year=2018/order_month=1/*.parquet")) == january
    assert [os.path.getmtime(p) for p in january] == stamps
    assert not os.path.exists(store.staging("order_pipeline", 1))


def test_new_orders_leave_stored_files_alone(spark, workdir):
    """A batch of new orders is appended to its month; stopped after that and rerun, it adds nothing twice."""
    store = ld.OrderStore(workdir)
    ld.run_order_load(spark, store, b.orders(spark, EXPORT), 0, RUN_AT, rule="export")
    march = f"{store.clean_orders}/order_year=2018/order_month=3/*.parquet"
    before = set(glob.glob(march))
    # Made-up orders that the store does not hold yet.
    feed = b.updates(spark, [(i, f"n{i}", "c9", "created", "2018-03-20", "2018-03-20", "2018-03-20") for i in range(9)])

    def stop(name):
        if name == "changes":
            raise RuntimeError(name)

    with pytest.raises(RuntimeError):
        ld.run_order_load(spark, store, feed, 1, RUN_AT, on_step=stop)
    assert before and before < set(glob.glob(march))
    assert ld.read_clean_orders(spark, store).count() == 12
    again = ld.run_order_load(spark, store, feed, 1, RUN_AT)
    assert (again.rows_inserted, again.rows_updated) == (9, 0)
    assert ld.read_clean_orders(spark, store).count() == len(table(spark, store)) == 12
    assert ld.read_changes(spark, store).where("batch_id = 1 AND change_type = 'insert'").count() == 9


def simulate_daily(export, feed):
    """Brute force: apply the daily runs one by one in plain Python."""
    def day(x):
        return x.date()
    target = {}
    for o in export:
        oid = o[0]
        if oid is None or o[1] is None:
            continue
        if oid not in target or o[3] > target[oid][3]:
            target[oid] = o
    mark = max(o[3] for o in export if o[3] is not None)
    loaded = len(export)
    log = [len(export)]
    for d in sorted({day(r[6]) for r in feed}):
        batch = [r for r in feed if day(r[6]) == d and r[4] is not None and r[4] > mark]
        log.append(len(batch))
        if not batch:
            continue
        loaded += len(batch)
        mark = max(mark, max(r[4] for r in batch))
        win = {}
        for r in batch:
            if r[1] is None or r[2] is None:
                continue
            if r[1] not in win or (r[5], r[0]) > (win[r[1]][5], win[r[1]][0]):
                win[r[1]] = r
        for oid, r in win.items():
            if oid in target:
                old = target[oid]
                target[oid] = (oid, old[1], r[3], r[4])
            else:
                target[oid] = (oid, r[2], r[3], r[4])
    return {k: (v[1], v[2], v[3]) for k, v in target.items()}, mark, loaded, log


def test_daily_replay_matches_brute_force(spark, workdir):
    export = [("o1", "c1", "shipped", b.ts("2018-03-01 10:00")),
              ("o2", "c2", "shipped", b.ts("2018-03-02 10:00"))]
    feed = [(1, "o1", "c1", "delivered", "2018-03-01 10:00", "2018-03-03 09:00", "2018-03-03 09:00"),
            (2, "o3", "c3", "created", "2018-03-03 11:00", "2018-03-03 11:00", "2018-03-03 11:05"),
            (3, "o3", "c3", "approved", "2018-03-03 11:00", "2018-03-04 08:00", "2018-03-04 08:00"),
            (4, "o4", "c4", "created", "2018-03-04 09:00", "2018-03-04 09:00", "2018-03-04 09:01"),
            (5, None, "c5", "created", "2018-03-04 12:00", "2018-03-04 12:00", "2018-03-04 12:01"),
            (6, "o5", "c5", "created", "2018-03-05 07:00", "2018-03-05 07:00", "2018-03-06 07:00"),
            (7, "o2", "c2", "canceled", "2018-03-02 10:00", "2018-03-05 08:00", "2018-03-06 08:00")]
    store = ld.OrderStore(workdir)
    ld.initial_order_load(spark, store, b.orders(
        spark, [(o, a, s, "2018-03-01 10:00" if o == "o1" else "2018-03-02 10:00", None)
                for o, a, s, _ in export]), RUN_AT)
    ld.daily_order_loads(spark, store, b.updates(spark, feed))
    parsed = [(u, o, a, s, b.ts(p), b.ts(x), b.ts(l)) for u, o, a, s, p, x, l in feed]
    want, mark, loaded, log = simulate_daily(export, parsed)
    got = {r["order_id"]: (r["customer_id"], r["order_status"], r["order_purchase_timestamp"])
           for r in ld.read_clean_orders(spark, store).collect()}
    assert {k: (v[0], v[1], v[2].replace(tzinfo=None)) for k, v in got.items()} == \
        {k: (v[0], v[1], v[2].replace(tzinfo=None)) for k, v in want.items()}
    last, rows_loaded = state(spark, store)
    assert rows_loaded == loaded and last.replace(tzinfo=None) == mark.replace(tzinfo=None)
    history = ld.read_log(spark, store).orderBy("batch_id").collect()
    assert [r["rows_read"] for r in history] == log
    assert [r["run_at"].day for r in history[1:]] == [4, 5, 7]


def test_daily_replay_searches_the_store_once(spark, workdir, monkeypatch):
    """Later runs find stored and newly inserted orders without a search; a stop within a run changes nothing."""
    # Made-up changes: a stored order bought again later, a new order changed a day after, rows without keys.
    feed = b.updates(spark, [(1, "o2", "c2", "delivered", "2018-03-10", "2018-03-10", "2018-03-10"),
                             (2, "n1", "c4", "created", "2018-03-11", "2018-03-11", "2018-03-11"),
                             (3, "n1", "c4", "approved", "2018-03-12", "2018-03-12", "2018-03-12"),
                             (3, "n1", "c4", "approved", "2018-03-12", "2018-03-12", "2018-03-12"),
                             (4, None, "c5", "created", "2018-03-12", "2018-03-12", "2018-03-12"),
                             (5, "o3", "c3", "canceled", "2018-03-13", "2018-03-13", "2018-03-13"),
                             (6, "n2", None, "created", "2018-03-13", "2018-03-13", "2018-03-13")])
    searches = []
    search = ld._stored_among

    def counted(spark, store, winners, known=None):
        searches.append(known is None)
        return search(spark, store, winners, known)

    def stop(name):
        steps.append(name)
        if steps.count("changes") == 2:
            raise RuntimeError(name)

    monkeypatch.setattr(ld, "_stored_among", counted)
    stores = [ld.OrderStore(f"{workdir}/{name}") for name in ("whole", "stopped")]
    for store in stores:
        ld.run_order_load(spark, store, b.orders(spark, EXPORT), 0, RUN_AT, rule="export")
    ld.daily_order_loads(spark, stores[0], feed)
    assert searches == [True, False, False, False, False]
    steps = []
    with pytest.raises(RuntimeError):
        ld.daily_order_loads(spark, stores[1], feed, on_step=stop)
    ld.daily_order_loads(spark, stores[1], feed)
    logs = [[tuple(r) for r in ld.read_log(spark, store).orderBy("batch_id").collect()] for store in stores]
    assert [(r[-2], r[-1]) for r in logs[0]] == [(3, 0), (0, 1), (1, 0), (0, 1), (0, 1)]
    assert logs[0] == logs[1] and table(spark, stores[0]) == table(spark, stores[1])
    assert {k: r["order_status"] for k, r in table(spark, stores[0]).items()} == {
        "o1": "delivered", "o2": "delivered", "o3": "canceled", "n1": "approved"}


def test_lookback_rereads_recent_changes(spark, workdir):
    store = ld.OrderStore(workdir)
    ld.run_order_load(spark, store, b.orders(spark, EXPORT), 0, RUN_AT, rule="export")
    # A made-up status change of an order purchased before the mark.
    late = b.updates(spark, [(5, "o3", "c3", "canceled", "2018-03-05", "2018-03-20", "2018-03-20")])
    plain = ld.run_order_load(spark, store, late, 1, RUN_AT, rule="feed")
    assert plain.rows_read == 0
    wide = ld.run_order_load(spark, store, late, 2, RUN_AT, rule="feed",
                             lookback=dt.timedelta(days=1))
    assert (wide.rows_read, wide.rows_updated) == (1, 1)
    assert table(spark, store)["o3"]["order_status"] == "canceled"
    mark, _ = state(spark, store)
    assert (mark.month, mark.day) == (3, 5)


def test_history_is_not_read_again(spark, workdir, monkeypatch):
    """A new run takes mark and row count from the state; only a state that lags the log makes it read the log."""
    store = ld.OrderStore(workdir)
    run_all(spark, store)
    whole = ld.pipeline_log(spark, store, batch_id=1)
    assert whole.done.batch_id == 1
    real, read = ld.read_log, []
    monkeypatch.setattr(ld, "read_log", lambda *args: read.append(1) or real(*args))
    assert ld.pipeline_log(spark, store, batch_id=2) == ld.PipelineLog(2, whole.mark, whole.rows_loaded, None)
    assert not read

    def stop(name):
        if name == "state":
            raise RuntimeError(name)
    more = b.orders(spark, [("z", "c1", "shipped", "2018-05-01", None)])
    with pytest.raises(RuntimeError):
        ld.run_order_load(spark, store, more, 2, RUN_AT, rule="export", on_step=stop)
    late = ld.pipeline_log(spark, store, batch_id=3)
    assert read and (late.runs, late.rows_loaded) == (3, whole.rows_loaded + 1)
