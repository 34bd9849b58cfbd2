"""Ingest validation, de-duplication and receipts against a brute-force model."""

import json
from datetime import datetime, timedelta

from netlens.operators import ingest as I
from netlens.sources.ingest import read_ingest_batches


def brute_receipts(batches):
    """Straight Python statement of the ingest rules, batch by batch."""
    seen = set()
    out = {}
    for bid, arrival, body in sorted(batches, key=lambda b: (b[1], b[0])):
        text = body.strip()
        if not text:
            out[bid] = (False, "empty", None, 0, 0, 0, None)
            continue
        docs, bad = [], None
        for n, raw in enumerate(text.split("\n"), start=1):
            line = raw.strip()
            if not line:
                continue
            try:
                obj = json.loads(line)
                ok = (isinstance(obj, dict) and isinstance(obj.get("_index"), str)
                      and isinstance(obj.get("_id"), str) and isinstance(obj.get("_source"), dict))
            except ValueError:
                ok = False
            if not ok:
                bad = bad or n
            else:
                docs.append((obj["_index"], obj["_id"]))
        received = len([r for r in text.split("\n") if r.strip()])
        if bad:
            out[bid] = (False, "invalid", bad, received, 0, 0, None)
            continue
        written = 0
        for key in docs:
            if key not in seen:
                seen.add(key)
                written += 1
        loc = arrival.strftime("%Y/%m/%d/%H") if written else None
        out[bid] = (True, None, None, received, written, received - written, loc)
    return out


def _receipts(spark, batches):
    df = spark.createDataFrame(batches, "batch_id long, arrival_ts timestamp, body string")
    r = I.receipts(I.batch_verdicts(df), I.written_documents(I.batch_lines(df)))
    return {x["batch_id"]: (x["ok"], x["error"], x["error_line"], x["received"], x["written"], x["skipped"],
                            x["location"]) for x in r.collect()}


def test_sample_batches(spark):
    t0 = datetime(2026, 2, 2, 10, 0)

    def doc(i):
        return json.dumps({"_index": "ix", "_id": i, "_source": {"m": i}})
    batches = [(1, t0, doc("a") + "\n" + doc("b")), (2, t0 + timedelta(minutes=1), doc("a") + "\n" + doc("c"))]
    got = _receipts(spark, batches)
    assert got[1][3:6] == (2, 2, 0)
    assert got[2][3:6] == (2, 1, 1)


def test_odd_bodies(spark):
    t0 = datetime(2026, 2, 2, 10, 0)
    # made-up request bodies: blank lines, CRLF, repeated keys, a bad line, empty body, out-of-order arrival
    good = '{"_index":"ix","_id":"k1","_source":{}}'
    batches = [
        (10, t0, "  \n" + good + "\r\n\n" + '{"_index":"ix","_id":"k2","_id":"k3","_source":{"a":1}}\n'),
        (11, t0 + timedelta(minutes=5), good + '\n{"_index":"ix","_id":5,"_source":{}}'),
        (12, t0 + timedelta(minutes=6), "   \n\t "),
        (13, t0 - timedelta(minutes=1), '{"_index":"ix","_id":"k3","_source":{"b":2}}'),
        (14, t0 + timedelta(minutes=7), '[1,2]'),
        (15, t0 + timedelta(minutes=8), '{"_index":"ix","_id":"k9","_source":"x"}\n' + good),
    ]
    got = _receipts(spark, batches)
    assert got[13] == (True, None, None, 1, 1, 0, "2026/02/02/09")
    assert got[10] == (True, None, None, 2, 1, 1, "2026/02/02/10")
    assert got[11] == (False, "invalid", 2, 2, 0, 0, None)
    assert got[12] == (False, "empty", None, 0, 0, 0, None)
    assert got[14][:3] == (False, "invalid", 1)
    assert got[15][:3] == (False, "invalid", 1)


def test_lines_are_judged_without_a_shuffle(spark):
    df = spark.createDataFrame([(1, datetime(2026, 2, 2), "{}")], "batch_id long, arrival_ts timestamp, body string")
    assert "Exchange" not in I.batch_lines(df)._jdf.queryExecution().executedPlan().toString()


def test_matches_brute_force_on_table(spark, sf001):
    df = read_ingest_batches(spark, sf001)
    rows = [(r["batch_id"], r["arrival_ts"], r["body"]) for r in df.collect()]
    want = brute_receipts(rows)
    got = _receipts(spark, rows)
    assert got == want


def test_cursor_audit(spark):
    rows = [(1, "s", "2026-02-02T10:00:00Z"), (2, "s", "2026-02-02T09:00:00Z"), (3, "s", "bad"),
            (4, "s", "2026-02-02T09:30:00+06:00"), (5, "t", "2026-02-30T00:00:00")]
    df = spark.createDataFrame(rows, "seq long, stream string, last_ingested_iso string")
    got = {r["stream"]: tuple(r)[1:4] for r in I.cursor_audit(df).collect()}
    assert got["s"] == (4, 1, 2)
    assert got["t"] == (1, 1, 0)
    last = {r["stream"]: r["last_ingested_iso"] for r in I.last_cursor(df).collect()}
    assert last == {"s": "2026-02-02T09:30:00+06:00", "t": "2026-02-30T00:00:00"}


def test_only_the_previous_valid_update_counts(spark):
    hours = ["10", "08", "bad", "09"]
    df = spark.createDataFrame([(i, "s", f"2026-02-02T{h}:00:00Z") for i, h in enumerate(hours)], "seq long, stream string, last_ingested_iso string")
    # A block of one update, so that the previous one always lies in another block.
    assert [I.cursor_audit(df, block).first()["backward_moves"] for block in (1 << 16, 1, 2)] == [1, 1, 1]


def test_seen_keys_survive_runs(spark, scratch):
    import os
    from netlens.plans.ingest import ingest_into
    t0 = datetime(2026, 2, 2, 10, 0)
    first = spark.createDataFrame([(1, t0, '{"_index":"ix","_id":"a","_source":{}}')],
                                  "batch_id long, arrival_ts timestamp, body string")
    again = spark.createDataFrame([(2, t0 + timedelta(hours=1), '{"_index":"ix","_id":"a","_source":{"x":1}}\n'
                                                                  '{"_index":"ix","_id":"b","_source":{}}')],
                                  "batch_id long, arrival_ts timestamp, body string")
    root = os.path.join(scratch, "state")
    r1 = ingest_into(spark, first, root).collect()[0]
    r2 = ingest_into(spark, again, root).collect()[0]
    assert (r1["written"], r1["skipped"]) == (1, 0)
    assert (r2["written"], r2["skipped"], r2["location"]) == (1, 1, "2026/02/02/11")
    landed = spark.read.text(os.path.join(root, "landing"))
    assert landed.count() == 2
